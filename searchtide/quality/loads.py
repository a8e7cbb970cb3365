"""Audit the input data for archive duplicates and overlaps, and for late-arriving events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from searchtide.functions.dates import date_literal, interval_literal
from searchtide.marts.dashboard import DASHBOARD_KEYS
from searchtide.marts.usage import USAGE_KEYS
from searchtide.operators.combine import aggregate, union_all
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sources.tables import Sources

ARCHIVE_KEYS = {"usage_archive": USAGE_KEYS, "dashboard_archive": DASHBOARD_KEYS}
EVENT_TIME_COLUMNS = {
    "search_facts": "search_event_start_ts",
    "attribution_events": "conversion_event_time",
    "daily_visitors": "event_date",
}
# Time from the start of a day to its refresh at 16:00 the next day.
REFRESH_DELAY = timedelta(days=1, hours=16)


def audit_archive(
    archive: DataFrame, key_columns: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count duplicate rows and keys per archive day, and flag days that overlap live data."""
    row_counts = aggregate(archive, archive.columns, {"copies": "count(*)"})
    key_counts = aggregate(
        row_counts,
        key_columns,
        {
            "copies": "sum(copies)",
            "variants": "count(*)",
            "sessions": "sum(search_sessions * copies)",
        },
    )
    return aggregate(
        key_counts,
        ["dte"],
        {
            "row_count": "sum(copies)",
            "repeated_rows": "sum(copies) - sum(variants)",
            "repeated_keys": "sum(copies) - count(*)",
            "search_sessions": "coalesce(sum(sessions), 0)",
            "overlaps_live": f"dte >= {date_literal(rules.cutoff)}",
        },
    )


def measure_lateness(
    events: DataFrame, time_column: str, refresh_delay: timedelta = REFRESH_DELAY
) -> DataFrame:
    """Count each day's events loaded after that day's refresh, and report the maximum delay."""
    load_times = events.selectExpr(f"CAST({time_column} AS date) AS dte", "loaded_at")
    refresh_time = f"CAST(dte AS timestamp_ntz) + {interval_literal(refresh_delay)}"
    return aggregate(
        load_times.filter("dte IS NOT NULL"),
        ["dte"],
        {
            "row_count": "count(*)",
            "late_rows": f"count_if(loaded_at > {refresh_time})",
            "max_delay_days": "max(datediff(CAST(loaded_at AS date), dte))",
        },
    )


def archive_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check whether appending the archives would cause double counting.

    One row per archive and day: duplicate rows, duplicate keys, and overlap with live days.
    """
    sources = Sources.from_folder(spark, data_dir)
    return union_all(
        audit_archive(sources[name], key_columns, rules).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, key_columns in ARCHIVE_KEYS.items()
    )


def source_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late events arrive, which determines how many past days a merge must restate.

    One row per event table and day.
    """
    sources = Sources.from_folder(spark, data_dir)
    return union_all(
        measure_lateness(sources[name], time_column).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, time_column in EVENT_TIME_COLUMNS.items()
    )
