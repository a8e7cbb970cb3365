"""Search adoption reports: usage by local day, weekly usage rates and rolling reach."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from searchtide.functions.dates import week_start
from searchtide.marts.searches import read_searches
from searchtide.marts.usage import build_usage_rows
from searchtide.operators.calendar import get_date_range, fill_missing_dates
from searchtide.operators.combine import aggregate
from searchtide.operators.lineage import checkpoint
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sources.tables import Sources


def compute_weekly_usage_rates(usage: DataFrame) -> DataFrame:
    """Compute the share of visits with a search and with a search order, per week and platform."""
    totals = aggregate(
        usage.selectExpr("*", f"{week_start('dte')} AS week_start"),
        ["week_start", "platform"],
        {
            "visits": "coalesce(sum(daily_visits), 0)",
            "search_visits": "coalesce(sum(visit_w_search_session), 0)",
            "order_visits": "coalesce(sum(daily_search_order_devices), 0)",
        },
    )
    rates = totals.selectExpr(
        "*",
        "try_divide(search_visits, visits) AS search_rate",
        "try_divide(order_visits, visits) AS order_rate",
    )
    prior_week_window = "PARTITION BY platform ORDER BY week_start RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    return rates.selectExpr(
        "*", f"max(search_rate) OVER ({prior_week_window}) AS previous_search_rate"
    )


def compute_trailing_reach(
    searches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact distinct counts of searching devices for each date and trailing window.

    Each active day covers an interval that ends when the window expires or the device searches
    again. A device's intervals never overlap, so the counts are additive. Intervals are aggregated
    before being exploded into dates.
    """
    device_days = (
        searches.filter("device_id IS NOT NULL").select("device_id", "dte").distinct()
    )
    next_active_date = "lead(dte) OVER (PARTITION BY device_id ORDER BY dte)"
    intervals = device_days.selectExpr(
        "dte", f"least(datediff({next_active_date}, dte), {max(window_days)}) AS days"
    )
    interval_counts = checkpoint(
        aggregate(intervals, ["dte", "days"], {"devices": "count(*)"})
    )
    reach_exprs = {
        f"devices_{days}d": f"if(age < {days}, devices, 0)" for days in window_days
    }
    exploded = interval_counts.selectExpr(
        "*", "explode(sequence(0, days - 1)) AS age"
    ).selectExpr(
        "date_add(dte, age) AS dte",
        *(f"{sql} AS {name}" for name, sql in reach_exprs.items()),
    )
    return fill_missing_dates(
        exploded, [], list(reach_exprs), *get_date_range(interval_counts)
    )


def usage_by_local_day(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily usage with all three sources dated in the local time zone.

    The published table dates searches in UTC, so an evening search falls on a different date from
    its visit. This report computes the same rows without that mismatch and excludes the archive.
    """
    local_rules = replace(rules, search_zone=rules.local_zone)
    return build_usage_rows(Sources.from_folder(spark, data_dir), local_rules)


def usage_rate_weekly(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the weekly shares of visitors who search and who order through search.

    One row per week and platform, covering both live and archived rows of the usage table.
    """
    sources = Sources.from_folder(spark, data_dir)
    return compute_weekly_usage_rates(
        build_usage_rows(sources, rules).unionByName(sources["usage_archive"])
    )


def rolling_search_reach(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report active searchers over rolling 1-, 7- and 28-day windows.

    One row per calendar day, with exact distinct device counts.
    """
    return compute_trailing_reach(read_searches(spark, data_dir, rules))
