"""Split search terms into head, torso, tail and long tail by their share of search sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from searchtide.marts.searches import count_sessions
from searchtide.operators.combine import aggregate, union_all
from searchtide.operators.distinct import estimate_distinct
from searchtide.operators.lineage import checkpoint
from searchtide.operators.lookup import lookup
from searchtide.rules import DEFAULT_RULES, Rules

BUCKETS = ("head", "torso", "tail", "long tail")


def bucket_terms(
    searches: DataFrame,
    rules: Rules = DEFAULT_RULES,
    within: Sequence[str] = (),
    approximate: bool = False,
) -> DataFrame:
    """Count sessions per term and assign volume buckets, globally or per `within` group."""
    keys = [*within, "search_term"]
    if approximate:
        volumes = estimate_distinct(searches, keys, "search_id", "search_sessions")
    else:
        volumes = count_sessions(searches, keys)
    return assign_buckets(volumes, rules, within)


def add_sessions(
    buckets: DataFrame | None, increments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add incremental `search_sessions` to the existing counts, if any, and reassign buckets."""
    volumes = increments if buckets is None else union_all([buckets, increments])
    totals = aggregate(
        volumes, ["search_term"], {"search_sessions": "sum(search_sessions)"}
    )
    return assign_buckets(totals, rules)


def assign_buckets(
    volumes: DataFrame, rules: Rules = DEFAULT_RULES, within: Sequence[str] = ()
) -> DataFrame:
    """Add `volume_cum_sum` and `volume_bucket` based on each term's `search_sessions`.

    The cumulative sum covers all terms with at least as many sessions, so it depends only on a
    term's count. The window therefore runs over distinct counts instead of terms: T sessions yield
    fewer than sqrt(2 T) + 1 distinct counts, about 1.4 million for a trillion sessions.
    """
    volumes = checkpoint(volumes)
    keys = [*within, "search_sessions"]
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    cumulative_volumes = aggregate(
        volumes, keys, {"volume": "sum(search_sessions)"}
    ).selectExpr(
        *keys,
        f"sum(volume) OVER ({partition_clause} ORDER BY search_sessions DESC) AS volume_cum_sum",
        f"sum(volume) OVER ({partition_clause}) AS total",
    )
    when_clauses = " ".join(
        f"WHEN volume_cum_sum <= total * {share}BD THEN '{bucket}'"
        for bucket, share in zip(BUCKETS, rules.bucket_shares)
    )
    buckets = cumulative_volumes.selectExpr(
        *keys,
        "volume_cum_sum",
        f"CASE {when_clauses} ELSE '{BUCKETS[-1]}' END AS volume_bucket",
    )
    if not within:
        return lookup(volumes, buckets, keys, small=True)
    # The size bound is per group and the number of groups is unbounded, so the lookup may be large.
    return lookup(volumes, checkpoint(buckets), keys, null_safe=True)
