"""Audits of daily session totals: cross-table reconciliation and volume anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from searchtide.marts.dashboard import CELL_KEYS
from searchtide.marts.intent import flag_scores
from searchtide.marts.searches import (
    count_sessions,
    normalise_searches,
    read_searches,
    build_search_base_rows,
)
from searchtide.marts.usage import (
    aggregate_usage,
    build_search_activity,
    build_visit_rows,
)
from searchtide.operators.calendar import get_date_range, fill_missing_dates
from searchtide.operators.combine import aggregate, union_all
from searchtide.operators.lineage import checkpoint
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sources.tables import Sources


def reconcile_sessions(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare each day's distinct session count with the sums of the usage and dashboard rows.

    Usage omits sessions of devices without a visit and double-counts those of devices that visited
    several locations. The dashboard counts a session once per cell and intent flag combination.
    """
    searches = normalise_searches(sources["search_facts"], rules)
    visits = build_visit_rows(sources, rules)
    # Add a daily total group of all visitors, to count the sessions that have a matching visit.
    daily_visitors = visits.selectExpr("dte", "device_id", "true AS is_whole_day")
    usage = aggregate(
        aggregate_usage(
            union_all([visits, daily_visitors]), build_search_activity(searches)
        ),
        ["dte"],
        {
            "with_visit": "sum(search_sessions) FILTER (WHERE is_whole_day)",
            "usage_sessions": "sum(search_sessions) FILTER (WHERE is_whole_day IS NULL)",
        },
    )
    return (
        count_sessions(searches, ["dte"])
        .join(usage, "dte", "left")
        .join(_count_dashboard_sessions(sources, rules), "dte")
        .selectExpr(
            "dte",
            "search_sessions",
            "search_sessions - coalesce(with_visit, 0) AS sessions_without_visit",
            "coalesce(usage_sessions, 0) AS usage_sessions",
            "dashboard_sessions",
        )
    )


def flag_volume_anomalies(
    searches: DataFrame, weeks: int = 4, z_threshold: float = 4
) -> DataFrame:
    """Compare each region's daily sessions with the same-weekday mean of the previous `weeks`.

    Counts are assumed to be Poisson (variance equal to the mean). A day is flagged when it is more
    than `z_threshold` standard deviations from the mean. Days without searches count as 0.
    """
    counts = checkpoint(count_sessions(searches, ["region_name", "dte"]))
    start_date, end_date = get_date_range(counts)
    daily = fill_missing_dates(
        counts, ["region_name"], ["search_sessions"], start_date, end_date
    )
    weekday_window = (
        "(PARTITION BY region_name, weekday(dte) ORDER BY dte"
        f" ROWS BETWEEN {weeks} PRECEDING AND 1 PRECEDING)"
    )
    with_baseline = daily.selectExpr(
        "*",
        f"avg(search_sessions) OVER {weekday_window} AS expected_sessions",
        f"count(*) OVER {weekday_window} AS weeks_known",
    )
    max_squared_deviation = f"{z_threshold**2} * greatest(expected_sessions, 1)"
    return with_baseline.filter(f"weeks_known = {weeks}").selectExpr(
        "dte",
        "region_name",
        "search_sessions",
        "expected_sessions",
        f"pow(search_sessions - expected_sessions, 2) > {max_squared_deviation} AS is_anomaly",
    )


def session_reconciliation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report how the usage and dashboard sums differ from the distinct session count.

    One row per day with the distinct count and both sums; see `reconcile_sessions`.
    """
    return reconcile_sessions(Sources.from_folder(spark, data_dir), rules)


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect spikes and drops in search volume, such as those caused by holidays or missing logs.

    One row per region and day from the fifth week on, with the expected volume.
    """
    return flag_volume_anomalies(read_searches(spark, data_dir, rules))


def _count_dashboard_sessions(sources: Sources, rules: Rules) -> DataFrame:
    """Sum the dashboard's sessions per day without building it; cells fan out per flag set."""
    sessions = (
        build_search_base_rows(sources, rules)
        .selectExpr(*CELL_KEYS, "search_id")
        .distinct()
    )
    term_sessions = aggregate(
        sessions, ["dte", "search_term"], {"sessions": "count(search_id)"}
    )
    flag_sets = flag_scores(sources["term_scores"], rules).distinct()
    flag_set_counts = aggregate(flag_sets, ["search_term"], {"flag_sets": "count(*)"})
    return aggregate(
        term_sessions.join(flag_set_counts, "search_term", "left"),
        ["dte"],
        {"dashboard_sessions": "sum(sessions * coalesce(flag_sets, 1))"},
    )
