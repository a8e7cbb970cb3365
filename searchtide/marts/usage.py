"""Daily visits, search reach, funnel and search-driven orders by platform and location.

All of a device's daily activity is attributed to each visit group it appears in. A row-level join
of visits, searches and orders would fan out for high-volume devices, so activity is pre-aggregated
to one summary per device and day, and the summaries are then summed.

Distinct counts are additive only for ids that belong to one device. Id components are concatenated
without a separator, so ids can collide across devices. These *shared ids* are excluded from the
summaries and kept on separate rows, to be counted once per group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from searchtide.functions.bits import BitSet
from searchtide.functions.dates import date_literal
from searchtide.functions.funnel import (
    CLICKED,
    CONVERTED,
    POSITION_SUMS,
    STORE_SEARCH_WITHOUT_RESULTS,
)
from searchtide.functions.text import fingerprint
from searchtide.marts.attribution import STORE_VISIT_ID, get_checkouts_with_stores
from searchtide.marts.searches import normalise_searches
from searchtide.operators.combine import aggregate, union_all
from searchtide.operators.distinct import DistinctSums
from searchtide.operators.lineage import checkpoint
from searchtide.operators.lookup import lookup
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sources.tables import Sources

# Bit flags for the funnel steps a device reached in a search or order.
_FUNNEL_STEPS = BitSet(["searched", "clicked", "converted", "found_nothing", "ordered"])
_SEARCHED = _FUNNEL_STEPS.holds("steps", "searched")
_ORDERED = _FUNNEL_STEPS.holds("steps", "ordered")

# Device and id count measures, each mapped to its filter condition on activity rows.
_DEVICE_COUNTS = {
    "daily_visits": "true",
    "visit_w_search_session": _SEARCHED,
    "daily_search_order_devices": _ORDERED,
}
_SESSION_COUNTS = {
    "search_sessions": _SEARCHED,
    "search_clicked_sessions": _FUNNEL_STEPS.holds("steps", "clicked"),
    "search_converted_sessions": _FUNNEL_STEPS.holds("steps", "converted"),
    "search_null_sessions": _FUNNEL_STEPS.holds("steps", "found_nothing"),
}
_ID_COUNTS = {**_SESSION_COUNTS, "nv_search_traffic": _ORDERED}
_DISTINCT_POSITION_SUMS = DistinctSums(POSITION_SUMS)

DEVICE_DAY_KEYS = ["dte", "device_id"]
_BITSET_AGGREGATES = {"steps": "bit_or(steps)", **_DISTINCT_POSITION_SUMS.merged()}
# Non-additive values. All are null on a device's summary row.
_EXCEPTION_COLUMNS = ["shared_id", *_DISTINCT_POSITION_SUMS.outliers]

USAGE_SOURCES = ("daily_visitors", "search_facts", "attribution_events")
USAGE_KEYS = ("dte", "platform", "district_name", "submarket_name", "region_name")
USAGE_MEASURES = (
    "daily_visits",
    "visit_w_search_session",
    *_SESSION_COUNTS,
    *POSITION_SUMS,
    "daily_search_order_devices",
    "nv_search_traffic",
)


def build_usage_rows(
    sources: Sources,
    rules: Rules = DEFAULT_RULES,
    approximate: bool = False,
    searches: DataFrame | None = None,
) -> DataFrame:
    """Compute usage table rows, reusing the normalised `searches` if provided."""
    visits = build_visit_rows(sources, rules)
    activity = build_activity_rows(sources, rules, searches)
    return aggregate_usage(visits, activity, approximate)


def build_visit_rows(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select the usage keys and device id of each visit on or after the cutoff."""
    visits = sources["daily_visitors"].withColumnRenamed("event_date", "dte")
    return visits.filter(f"dte >= {date_literal(rules.cutoff)}").selectExpr(
        *USAGE_KEYS, "device_id"
    )


def build_activity_rows(
    sources: Sources, rules: Rules = DEFAULT_RULES, searches: DataFrame | None = None
) -> DataFrame:
    """Return one narrow row per search or search-driven order with a non-null device id."""
    orders = get_checkouts_with_stores(sources, rules).filter("device_id IS NOT NULL")
    order_activity = orders.selectExpr(
        "event_date AS dte",
        "device_id",
        f"{STORE_VISIT_ID} AS id",
        f"{_FUNNEL_STEPS.bits['ordered']} AS steps",
    )
    if searches is None:
        searches = normalise_searches(sources["search_facts"], rules)
    return union_all([build_search_activity(searches), order_activity])


def build_search_activity(searches: DataFrame) -> DataFrame:
    """Build activity rows from searches only."""
    step_conditions = {
        "searched": "true",
        "clicked": CLICKED,
        "converted": CONVERTED,
        "found_nothing": STORE_SEARCH_WITHOUT_RESULTS,
    }
    return searches.filter("device_id IS NOT NULL").selectExpr(
        *DEVICE_DAY_KEYS,
        "search_id AS id",
        f"{_FUNNEL_STEPS.pack(step_conditions)} AS steps",
        *(f"{position} AS {name}" for name, position in POSITION_SUMS.items()),
    )


def aggregate_usage(
    visits: DataFrame, activity: DataFrame, approximate: bool = False
) -> DataFrame:
    """Aggregate each device's activity into the visit groups it appeared in that day.

    The grouping keys are all columns of `visits` except `device_id`. A device has too few daily
    sessions to benefit from a sketch, so `approximate` counts short fingerprints of the search ids
    instead. Orders and positions stay exact.
    """
    if approximate:
        short_id = f"conv({fingerprint('id')}, 10, 36)"
        activity = activity.withColumn("id", expr(f"if({_SEARCHED}, {short_id}, id)"))
    return compute_usage_totals(
        usage_subtotals(visits, activity), _get_group_keys(visits)
    )


def usage_subtotals(visits: DataFrame, activity: DataFrame) -> DataFrame:
    """Aggregate device summaries to one row per group, plus one per non-additive value in it."""
    measures = {
        **{
            name: f"count(if({cond}, device_id, NULL))"
            for name, cond in _DEVICE_COUNTS.items()
        },
        **{name: f"coalesce(sum({name}), 0)" for name in _ID_COUNTS},
        **_DISTINCT_POSITION_SUMS.merged(),
    }
    summaries = _summarise_devices(activity)
    joined = (
        visits.repartition(*DEVICE_DAY_KEYS)
        .distinct()
        .join(summaries, DEVICE_DAY_KEYS, "left")
    )
    return aggregate(joined, [*_get_group_keys(visits), *_EXCEPTION_COLUMNS], measures)


def update_subtotals(
    subtotals: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Update subtotals for devices with new events by retracting `before` and adding `after`."""
    count_columns = [*_DEVICE_COUNTS, *_ID_COUNTS]
    retractions = before.withColumns({name: -col(name) for name in count_columns})
    sums = {
        name: f"sum({name})" for name in count_columns
    } | _DISTINCT_POSITION_SUMS.merged()
    return aggregate(
        union_all([subtotals, retractions, after]),
        [*USAGE_KEYS, *_EXCEPTION_COLUMNS],
        sums,
    )


def compute_usage_totals(
    subtotals: DataFrame, keys: Sequence[str] = USAGE_KEYS
) -> DataFrame:
    """Roll up subtotals into the final usage measures for each group."""
    is_summary = " AND ".join(f"{column} IS NULL" for column in _EXCEPTION_COLUMNS)
    totals = {
        **{name: f"sum(if({is_summary}, {name}, 0))" for name in _DEVICE_COUNTS},
        **{
            name: f"sum(if(shared_id IS NULL, {name}, least({name}, 1)))"
            for name in _ID_COUNTS
        },
        **_DISTINCT_POSITION_SUMS.totals(),
    }
    return aggregate(subtotals, keys, {name: totals[name] for name in USAGE_MEASURES})


def _get_group_keys(visits: DataFrame) -> list[str]:
    return [column for column in visits.columns if column != "device_id"]


def _flag_shared_ids(activity: DataFrame) -> DataFrame:
    """Add `is_shared`: true if multiple devices use the id on the same day, otherwise null.

    Only numeric columns are shuffled. An id contains its device id, so the substring's offset and
    length identify the device; for fingerprinted ids, the device id is hashed instead. An id
    flagged because of a hash collision is still counted exactly.
    """
    hashed = activity.selectExpr("*", "xxhash64(dte, id) AS id_hash")
    device_span = "shiftleft(bigint(nullif(instr(id, device_id), 0)), 32) + octet_length(device_id)"
    id_devices = hashed.filter("id IS NOT NULL").selectExpr(
        "id_hash", f"coalesce({device_span}, xxhash64(device_id)) AS device"
    )
    id_flags = aggregate(
        id_devices, ["id_hash"], {"is_shared": "min(device) != max(device)"}
    )
    return lookup(hashed, checkpoint(id_flags.filter("is_shared")), ["id_hash"])


def _summarise_devices(activity: DataFrame) -> DataFrame:
    """Return one summary row per device and day, plus one per shared id or outlier position.

    Ids are nearly unique, so pre-aggregating by id would not reduce the data. A single shuffle by
    device and day is reused by both aggregations and the join to visits.
    """
    encoded = _DISTINCT_POSITION_SUMS.encode(
        _flag_shared_ids(activity).repartition(*DEVICE_DAY_KEYS), "id"
    )
    id_summaries = aggregate(
        encoded,
        [*DEVICE_DAY_KEYS, "id", *_DISTINCT_POSITION_SUMS.outliers],
        {**_BITSET_AGGREGATES, "is_shared": "count(if(is_shared, id, NULL)) > 0"},
    )
    # A shared id is counted on its own row, but still marks its device's summary row as active.
    exploded = id_summaries.selectExpr(
        "*", "explode(if(is_shared, array(NULL, id), array(NULL))) AS shared_id"
    )
    should_count = "is_shared = (shared_id IS NOT NULL)"
    counts = {
        name: f"count(if({cond} AND {should_count}, id, NULL))"
        for name, cond in _ID_COUNTS.items()
    }
    return aggregate(
        exploded, [*DEVICE_DAY_KEYS, *_EXCEPTION_COLUMNS], counts | _BITSET_AGGREGATES
    )
