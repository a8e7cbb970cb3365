"""Forecast each region's daily search sessions.

Regional counts are too noisy to fit weekly seasonality and trend individually. Both are fitted to
the total across regions, excluding outlier days, and that baseline is allocated by each region's
recent share. After a single pass to count sessions, all steps use one row per region and day.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from searchtide.functions.dates import date_literal
from searchtide.marts.searches import count_sessions, read_searches
from searchtide.operators.calendar import get_date_range, fill_missing_dates
from searchtide.operators.combine import aggregate
from searchtide.operators.lineage import checkpoint
from searchtide.rules import DEFAULT_RULES, Rules

# Half-life, in days, of the exponential decay weights used for a region's share.
_SHARE_HALF_LIFE = 42
# Number of fitted days at which the trend's shrinkage factor is 0.5.
_TREND_HALF_WEIGHT_DAYS = 21
# Outlier threshold: this fraction of the expected count plus this many Poisson standard deviations.
_ODD_SHARE, _ODD_DEVIATIONS = 0.1, 3


def forecast_volume(
    searches: DataFrame, start: date, horizon_days: int = 14
) -> DataFrame:
    """Return forecasts and actuals for `horizon_days` from `start`, fitted on earlier searches."""
    counts = checkpoint(count_sessions(searches, ["region_name", "dte"]))
    history = counts.filter(f"dte < {date_literal(start)}")
    history_start = get_date_range(history)[0] or start
    with_first_seen = counts.selectExpr(
        "*", "min(dte) OVER (PARTITION BY region_name) AS first_seen"
    )
    daily = fill_missing_dates(
        with_first_seen.filter(f"first_seen < {date_literal(start)}"),
        ["region_name"],
        ["search_sessions"],
        history_start,
        start + timedelta(days=horizon_days - 1),
    )
    daily = checkpoint(
        daily.selectExpr("*", f"datediff(dte, {date_literal(start)}) AS day")
    )

    weight = f"if(is_ordinary, pow(2, day / {_SHARE_HALF_LIFE}), 0)"
    by_region = "OVER (PARTITION BY region_name)"
    share = (
        f"try_divide(sum({weight} * search_sessions) {by_region},"
        f" sum({weight} * baseline) {by_region})"
    )
    forecasts = daily.join(_forecast_baseline(daily), "day").selectExpr(
        "region_name",
        "dte",
        "search_sessions AS actual_sessions",
        f"coalesce({share} * baseline, 0) AS forecast_sessions",
    )
    return forecasts.filter(f"dte >= {date_literal(start)}")


def search_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    start: date = date(2024, 3, 18),
) -> DataFrame:
    """Return forecast and actual search sessions per region for the two weeks from `start`."""
    return forecast_volume(read_searches(spark, data_dir, rules), start)


def _forecast_baseline(daily: DataFrame) -> DataFrame:
    """Compute the expected total for each past and future `day`; flag non-outlier past days."""
    by_weekday = "OVER (PARTITION BY pmod(day, 7))"
    by_week = "OVER (PARTITION BY floor(day / 7))"
    tolerance = f"{_ODD_SHARE} * usual + {_ODD_DEVIATIONS} * sqrt(usual + 1)"
    shrinkage = (
        f"count(level) OVER () / (count(level) OVER () + {_TREND_HALF_WEIGHT_DAYS})"
    )
    mean_day = "avg(if(level IS NULL, NULL, day)) OVER ()"
    trend = f"coalesce({shrinkage} * regr_slope(level, day) OVER () * (day - {mean_day}), 0)"
    return (
        aggregate(daily, ["day"], {"total": "sum(if(day < 0, search_sessions, NULL))"})
        .selectExpr("*", f"median(total) {by_weekday} AS typical")
        .selectExpr(
            "*",
            f"typical * coalesce(median(try_divide(total, typical)) {by_week}, 1) AS usual",
        )
        .selectExpr(
            "day", f"if(abs(total - usual) <= {tolerance}, total, NULL) AS total"
        )
        .selectExpr(
            "*",
            f"coalesce(avg(total) {by_weekday}, avg(total) OVER ()) AS weekday_mean",
        )
        .selectExpr("*", "try_divide(total, weekday_mean) AS level")
        .selectExpr(
            "day",
            "total IS NOT NULL AS is_ordinary",
            f"weekday_mean * greatest(1 + {trend}, 0) AS baseline",
        )
    )
