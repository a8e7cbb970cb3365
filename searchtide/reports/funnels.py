"""Search funnel reports at coarser grains than the dashboard.

A session can appear in many dashboard rows, so summing them overcounts. These reports recompute
the distinct session counts.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from searchtide.functions.dates import month_start, week_start
from searchtide.functions.funnel import (
    BASIC_FUNNEL,
    CLICKED,
    CONVERTED,
    FULL_FUNNEL,
    NO_RESULTS,
    POSITION_SUMS,
)
from searchtide.marts.intent import INTENTS, with_intents
from searchtide.marts.searches import (
    count_sessions,
    normalise_searches,
    read_searches,
    build_search_base_rows,
)
from searchtide.marts.volume import assign_buckets
from searchtide.operators.combine import aggregate, union_all
from searchtide.operators.lineage import checkpoint
from searchtide.operators.lookup import lookup
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sources.tables import Sources

GEO_COLUMNS = ("country_name", "region_name", "submarket_name", "district_name")


def roll_up_by_geography(search_base: DataFrame) -> DataFrame:
    """Roll up the monthly funnel at each `geo_level`, from global (0) to district (4)."""
    monthly = search_base.selectExpr("*", f"{month_start('dte')} AS month_start")
    subtotals = _subtotals(monthly, ["month_start"], GEO_COLUMNS)
    levels = subtotals.selectExpr(
        "*", f"explode(sequence(0, {len(GEO_COLUMNS)})) AS geo_level"
    )
    geo_exprs = {
        name: expr(f"if(geo_level > {i}, {name}, NULL)")
        for i, name in enumerate(GEO_COLUMNS)
    }
    return _sum_subtotals(
        levels.withColumns(geo_exprs), ["month_start", "geo_level", *GEO_COLUMNS]
    )


def compare_buckets(searches: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the weekly funnel, term count and session share for each volume bucket.

    A single pass pre-aggregates the searches by week and term. Both the buckets and the funnel are
    derived from those subtotals.
    """
    with_week = searches.selectExpr("*", f"{week_start('dte')} AS week_start")
    subtotals = checkpoint(_subtotals(with_week, [], ["week_start", "search_term"]))
    volumes = _sum_subtotals(subtotals, ["search_term"]).select(
        "search_term", "search_sessions"
    )
    buckets = checkpoint(
        assign_buckets(volumes, rules).select("search_term", "volume_bucket")
    )
    keys = ["week_start", "volume_bucket"]
    # Add one marker row per week and term, to count the distinct terms in each bucket.
    term_markers = (
        subtotals.select("week_start", "search_term")
        .distinct()
        .selectExpr("*", "1L AS terms")
    )
    bucketed = lookup(
        union_all([subtotals, term_markers]),
        buckets,
        ["search_term"],
        skew_of=subtotals,
    )
    term_count = expr("if(search_term IS NULL, 0L, coalesce(terms, 0L))")
    weekly = _sum_subtotals(
        bucketed.withColumn("terms", term_count), keys, ["terms", *BASIC_FUNNEL]
    )
    week_total = "sum(search_sessions) OVER (PARTITION BY week_start)"
    return weekly.selectExpr(
        "*", f"try_divide(search_sessions, {week_total}) AS session_share"
    )


def compare_intents(
    searches: DataFrame, scores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the weekly funnel per intent, counting a session once for each of its intents.

    Each session is shuffled with one intent bitmask per funnel step. The bitmasks are exploded
    only after sessions with identical masks have been aggregated.
    """
    weekly = with_intents(searches, scores, rules).selectExpr(
        "*", f"{week_start('dte')} AS week_start"
    )
    step_masks = {
        name: f"bit_or(if({condition}, intents, 0))"
        for name, condition in BASIC_FUNNEL.items()
    }
    sessions = aggregate(weekly, ["week_start", "search_id"], step_masks)
    mask_counts = aggregate(
        sessions, ["week_start", *step_masks], {"sessions": "count(search_id)"}
    )
    intent_structs = ", ".join(
        f"struct('{intent}', {bit})" for intent, bit in INTENTS.bits.items()
    )
    exploded = mask_counts.selectExpr(
        "*", f"inline(array({intent_structs})) AS (intent, bit)"
    )
    funnel = aggregate(
        exploded.filter("(search_sessions & bit) != 0"),
        ["week_start", "intent"],
        {name: f"sum(if(({name} & bit) != 0, sessions, 0))" for name in step_masks},
    )
    return funnel.selectExpr(
        "*", "try_divide(search_converted_sessions, search_sessions) AS conversion_rate"
    )


def summarise_click_positions(searches: DataFrame) -> DataFrame:
    """Compute the exact mean, median and 90th percentile of sessions' best click positions.

    Percentiles come from a cumulative histogram, which avoids sorting each group's sessions.
    """
    keys = ["month_start", "platform", "search_type"]
    clicks = searches.filter(
        f"{CLICKED} AND search_id IS NOT NULL AND first_clicked_position IS NOT NULL"
    ).selectExpr("*", f"{month_start('dte')} AS month_start")
    sessions = aggregate(
        clicks, [*keys, "search_id"], {"position": "min(first_clicked_position)"}
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    histogram = aggregate(
        sessions, [*keys, "position"], {"sessions": "count(*)"}
    ).selectExpr(
        "*",
        f"sum(sessions) OVER ({partition_clause} ORDER BY position) AS at_or_below",
        f"sum(sessions) OVER ({partition_clause}) AS total",
    )
    position_total = "CAST(sum(CAST(position AS decimal(19, 0)) * sessions) AS double)"
    return aggregate(
        histogram,
        keys,
        {
            "clicked_sessions": "sum(sessions)",
            "mean_position": f"{position_total} / sum(sessions)",
            "median_position": "min(position) FILTER (WHERE at_or_below >= 0.5 * total)",
            "p90_position": "min(position) FILTER (WHERE at_or_below >= 0.9 * total)",
        },
    )


def classify_app_sessions(searches: DataFrame) -> DataFrame:
    """Count daily app sessions by the furthest funnel stage that any of their searches reached.

    The search funnel counts each reformulated search as a separate failure. Here a session that
    converts after three terms is one conversion, and the term count measures the effort.
    """
    keys = ["dte", "platform"]
    session_keys = ["device_id", "session_id"]
    max_stage = f"max(if({CONVERTED}, 3, if({CLICKED}, 2, if({NO_RESULTS}, 0, 1))))"
    term_stages = aggregate(
        searches.dropna(subset=session_keys),
        [*keys, *session_keys, "search_term"],
        {"stage": max_stage},
    )
    sessions = aggregate(
        term_stages,
        [*keys, *session_keys],
        {
            "outcome": "array('nothing_found', 'abandoned', 'clicked', 'converted')[max(stage)]",
            "terms": "count(search_term)",
        },
    )
    outcomes = aggregate(
        sessions,
        [*keys, "outcome"],
        {"app_sessions": "count(*)", "mean_terms": "avg(terms)"},
    )
    day_total = f"sum(app_sessions) OVER (PARTITION BY {', '.join(keys)})"
    return outcomes.selectExpr("*", f"app_sessions / {day_total} AS session_share")


def funnel_by_search_type(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report sessions, clicks, conversions and empty results by search type.

    One row per day, platform and search type.
    """
    keys = ["dte", "platform", "search_type"]
    return count_sessions(
        read_searches(spark, data_dir, rules), keys, FULL_FUNNEL, POSITION_SUMS
    )


def funnel_geo_rollup(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the search funnel by geography, from district level up to the global total.

    One row per month and location at each `geo_level`. Sessions are deduplicated at every level.
    """
    return roll_up_by_geography(
        build_search_base_rows(Sources.from_folder(spark, data_dir), rules)
    )


def funnel_by_volume_bucket(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the search funnel by volume bucket, to compare popular and rare terms.

    One row per week and bucket; searches without a term have a null bucket.
    """
    return compare_buckets(read_searches(spark, data_dir, rules), rules)


def funnel_by_intent(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report search volume and conversion for item, store and vertical intents.

    One row per week and intent.
    """
    sources = Sources.from_folder(spark, data_dir)
    searches = normalise_searches(sources["search_facts"], rules)
    return compare_intents(searches, sources["term_scores"], rules)


def click_position_stats(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report summary statistics for the position of clicked search results.

    One row per month, platform and search type.
    """
    return summarise_click_positions(read_searches(spark, data_dir, rules))


def app_session_outcomes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report outcomes and mean term counts of app sessions with a search, per day and platform."""
    return classify_app_sessions(read_searches(spark, data_dir, rules))


def _subtotals(
    searches: DataFrame, fixed_keys: Sequence[str], rollup_keys: Sequence[str]
) -> DataFrame:
    """Pre-aggregate the funnel by all keys, so `_sum_subtotals` can sum it over `rollup_keys`.

    Nearly all sessions belong to a single group, so their counts are additive. Only sessions that
    span several groups keep their id, as `roaming_id`, to be deduplicated during the rollup.
    """
    step_flags = {name: f"max({condition})" for name, condition in BASIC_FUNNEL.items()}
    # Salt null search ids with a hash of the rollup keys to avoid a skewed partition.
    partition_keys = [
        *fixed_keys,
        "search_id",
        f"if(search_id IS NULL, hash({', '.join(rollup_keys)}), 0)",
    ]
    group_count = f"count(*) OVER (PARTITION BY {', '.join(partition_keys)})"
    sessions = aggregate(
        searches, [*fixed_keys, "search_id", *rollup_keys], step_flags
    ).selectExpr("*", f"if({group_count} > 1, search_id, NULL) AS roaming_id")
    count_exprs = {name: f"count(if({name}, search_id, NULL))" for name in step_flags}
    return aggregate(sessions, [*fixed_keys, "roaming_id", *rollup_keys], count_exprs)


def _sum_subtotals(
    subtotals: DataFrame,
    keys: Sequence[str],
    measures: Collection[str] = tuple(BASIC_FUNNEL),
) -> DataFrame:
    dedup_exprs = {
        name: f"if(roaming_id IS NULL, sum({name}), max({name}))" for name in measures
    }
    deduplicated = aggregate(subtotals, [*keys, "roaming_id"], dedup_exprs)
    return aggregate(deduplicated, keys, {name: f"sum({name})" for name in measures})
