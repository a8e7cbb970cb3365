"""Reporting tables that take each day from either the archive or live events, never both."""

from pyspark.sql import DataFrame, SparkSession

from searchtide.functions.dates import date_literal
from searchtide.marts.dashboard import computed_dashboard
from searchtide.marts.usage import build_usage_rows
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sources.tables import Sources


def append_earlier_history(
    live: DataFrame, archive: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union live rows with archive rows dated before the cutoff, tagging each with `row_source`."""
    before_cutoff = archive.filter(f"dte < {date_literal(rules.cutoff)}")
    return live.selectExpr("*", "'live' AS row_source").unionByName(
        before_cutoff.selectExpr("*", "'archive' AS row_source"),
        allowMissingColumns=True,
    )


def usage_history_guarded(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the usage table without double-counting days where archive and live data overlap.

    Same as `search_usage_daily`, but drops archive rows from the cutoff on and adds `row_source`.
    """
    sources = Sources.from_folder(spark, data_dir)
    return append_earlier_history(
        build_usage_rows(sources, rules), sources["usage_archive"], rules
    )


def dashboard_history_guarded(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the dashboard without double-counting days where archive and live data overlap.

    Same as `search_dashboard`, but drops archive rows from the cutoff on and adds `row_source`.
    """
    sources = Sources.from_folder(spark, data_dir)
    live = computed_dashboard(sources, rules)
    return append_earlier_history(live, sources["dashboard_archive"], rules)
