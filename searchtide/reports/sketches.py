"""Approximate reports that use mergeable sketches to avoid shuffling every search."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from searchtide.functions.dates import month_start
from searchtide.functions.text import fingerprint
from searchtide.marts.attribution import get_checkouts_with_stores, get_delivery_gmv
from searchtide.marts.intent import INTENTS, with_intents
from searchtide.marts.searches import normalise_searches, read_searches
from searchtide.operators.combine import aggregate
from searchtide.operators.lineage import checkpoint
from searchtide.operators.lookup import lookup
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sinks.target import TableSpec, Target
from searchtide.sources.tables import Sources

DAILY_SKETCHES = TableSpec("daily_search_sketches", day_column="dte")
VERTICALS = ("alc", "conv", "groc", "other_vertical", "pet", "rx")

# Global sketches are merged per shard first, so no single task receives every partial sketch.
_SHARD_EXPR = "spark_partition_id() % 128 AS shard"
# Number of counters in the top-k sketch. Its count error is under 0.04% of all searches.
_MAX_TRACKED_TERMS = 10_000
# 2^14 hashes per audience and 2^13 per daily sketch: standard errors of 0.8% and 1.1%.
_AUDIENCE_PRECISION, _DAILY_PRECISION = 14, 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"gmv_p50": "0.5", "gmv_p90": "0.9", "gmv_p99": "0.99"}


def build_daily_sketches(searches: DataFrame) -> DataFrame:
    """Build session and device theta sketches (at most 128 KB) per day, platform and region."""
    sketch_exprs = {
        name: f"theta_sketch_agg({fingerprint(column)}, {_DAILY_PRECISION})"
        for name, column in {
            "session_sketch": "search_id",
            "device_sketch": "device_id",
        }.items()
    }
    return aggregate(searches, ["dte", "platform", "region_name"], sketch_exprs)


def roll_up_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate distinct sessions and devices for any grouping of `build_daily_sketches` rows.

    A sketch union retains only the smallest hashes, so duplicates and merge order have no effect.
    """
    estimate_exprs = {
        name: f"theta_sketch_estimate(theta_union_agg({column}, {_DAILY_PRECISION}))"
        for name, column in {
            "search_sessions": "session_sketch",
            "devices": "device_sketch",
        }.items()
    }
    return aggregate(sketches, keys, estimate_exprs)


def find_heavy_hitters(searches: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find terms with at least `min_share` of all searches, in one pass with a fixed-size sketch.

    The threshold is lowered slightly so that sketch error cannot cause false negatives.
    """
    share_threshold = min_share - 5 / _MAX_TRACKED_TERMS
    if share_threshold < 1 / _MAX_TRACKED_TERMS:
        raise ValueError(f"A share of {min_share} is within the error of the sketch")
    shard_sketches = aggregate(
        searches.filter("search_term IS NOT NULL").selectExpr(
            "search_term", _SHARD_EXPR
        ),
        ["shard"],
        {
            "terms": f"approx_top_k_accumulate(search_term, {_MAX_TRACKED_TERMS})",
            "total": "count(*)",
        },
    )
    merged_sketch = f"approx_top_k_combine(terms, {_MAX_TRACKED_TERMS})"
    # Group by a constant so that empty input yields no rows instead of an unreadable sketch.
    top_k = aggregate(
        shard_sketches.selectExpr("*", "true AS everything"),
        ["everything"],
        {
            "terms": f"approx_top_k_estimate({merged_sketch}, {int(1 / share_threshold)})",
            "total_searches": "sum(total)",
        },
    )
    terms = top_k.selectExpr(
        "inline(terms) AS (search_term, searches)", "total_searches"
    )
    return terms.filter(f"searches >= {share_threshold}D * total_searches")


def estimate_order_value_quantiles(
    checkouts: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of delivery GMV per feature and store type."""
    keys = ["product_feature", "is_vertical"]
    attributions = checkouts.selectExpr(
        "order_uuid",
        "product_feature",
        "new_vertical_store_id IS NOT NULL AS is_vertical",
    )
    delivery_gmv = get_delivery_gmv(deliveries).filter("gmv IS NOT NULL")
    attributed = lookup(
        delivery_gmv, checkpoint(attributions.distinct()), ["order_uuid"], "inner"
    )
    attributed = checkpoint(attributed.select(*keys, "gmv"))
    probabilities = ", ".join(_QUANTILES.values())
    percentiles = (
        f"approx_percentile(gmv, array({probabilities}), {_QUANTILE_ACCURACY})"
    )
    estimates = checkpoint(aggregate(attributed, keys, {"estimates": percentiles}))
    # The estimates are computed as doubles, so map each back to the nearest observed value.
    nearest_value_exprs = {
        name: f"min(struct(abs(gmv - estimates[{i}]), gmv)).gmv"
        for i, name in enumerate(_QUANTILES)
    }
    measures = {"delivery_count": "count(*)", **nearest_value_exprs}
    return aggregate(lookup(attributed, estimates, keys), keys, measures)


def estimate_audience_overlap(
    searches: DataFrame, scores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate device counts and their overlap for each pair of verticals using theta sketches."""
    devices = with_intents(searches, scores, rules).selectExpr(
        "intents", f"{fingerprint('device_id')} AS device", _SHARD_EXPR
    )
    device_exprs = {
        name: f"if({INTENTS.holds('intents', name)}, device, NULL)"
        for name in VERTICALS
    }
    shard_sketches = aggregate(
        devices,
        ["shard"],
        {
            name: f"theta_sketch_agg({sql}, {_AUDIENCE_PRECISION})"
            for name, sql in device_exprs.items()
        },
    )
    audience_sketches = aggregate(
        shard_sketches,
        [],
        {name: f"theta_union_agg({name}, {_AUDIENCE_PRECISION})" for name in VERTICALS},
    )
    pair_structs = ", ".join(
        f"struct('{a}' AS intent_a, '{b}' AS intent_b,"
        f" theta_sketch_estimate({a}) AS devices_a, theta_sketch_estimate({b}) AS devices_b,"
        f" theta_sketch_estimate(theta_intersection({a}, {b})) AS devices_both)"
        for a, b in combinations(VERTICALS, 2)
    )
    return audience_sketches.selectExpr(f"inline(array({pair_structs}))")


def session_sketch_rollup(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    target_dir: str | None = None,
) -> DataFrame:
    """Publish daily sketches and roll them up into monthly session and device estimates.

    One row per month and region.
    """
    table = Target.at(spark, target_dir).table(DAILY_SKETCHES)
    table.replace(build_daily_sketches(read_searches(spark, data_dir, rules)))
    monthly = table.read().selectExpr("*", f"{month_start('dte')} AS month_start")
    return roll_up_sketches(monthly, ["month_start", "region_name"])


def heavy_terms_approx(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the terms with at least 0.5% of all searches, without counting every term.

    One row per term with its estimated search count and the exact overall total.
    """
    return find_heavy_hitters(read_searches(spark, data_dir, rules))


def order_value_quantiles_approx(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report approximate value percentiles for orders attributed to search.

    One row per feature and store type (restaurant or vertical).
    """
    sources = Sources.from_folder(spark, data_dir)
    checkouts = get_checkouts_with_stores(sources, rules)
    return estimate_order_value_quantiles(checkouts, sources["deliveries"])


def intent_audience_overlap_approx(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the search audience overlap between verticals as approximate device counts.

    One row for each of the fifteen pairs of verticals.
    """
    sources = Sources.from_folder(spark, data_dir)
    searches = normalise_searches(sources["search_facts"], rules)
    return estimate_audience_overlap(searches, sources["term_scores"], rules)
