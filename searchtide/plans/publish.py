"""Fully rebuild and publish each of the three reporting tables.

When building several tables, pass each the same normalised `searches` to read them only once.
"""

from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from searchtide.marts.dashboard import dashboard_rows, build_term_labels
from searchtide.marts.searches import normalise_searches, build_search_base_rows
from searchtide.marts.usage import build_usage_rows
from searchtide.marts.volume import bucket_terms
from searchtide.operators.lineage import checkpoint
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sinks.table import Table
from searchtide.sinks.target import TableSpec, Target
from searchtide.sources.tables import Sources

BUCKET_TABLE = TableSpec("search_volume_bucket")
USAGE_TABLE = TableSpec("search_usage_daily", day_column="dte")
DASHBOARD_TABLE = TableSpec("search_dashboard", day_column="dte")
ROLLED_ARCHIVE = TableSpec("dashboard_archive", day_column="dte")


def resolve_dashboard_inputs(
    sources: Sources, target: Target, rules: Rules
) -> tuple[Sources, Rules]:
    """Return the sources and rules for buckets and dashboard, applying any archive rollover."""
    archive = target.table(ROLLED_ARCHIVE)
    if not archive.exists():
        return sources, rules
    cutoff = date.fromisoformat(archive.properties["cutoff"])
    return sources.replacing(dashboard_archive=archive.read()), replace(
        rules, cutoff=cutoff
    )


def get_published_labels(sources: Sources, target: Target, rules: Rules) -> DataFrame:
    """Return each term's dashboard labels, using the buckets published in the target."""
    return checkpoint(
        build_term_labels(BUCKET_TABLE.read(target), sources["term_scores"], rules)
    )


def publish_buckets(
    sources: Sources,
    target: Target,
    rules: Rules = DEFAULT_RULES,
    approximate: bool = False,
    searches: DataFrame | None = None,
    **properties: Any,
) -> Table:
    """Overwrite the bucket table with each term's session count and volume bucket."""
    sources, rules = resolve_dashboard_inputs(sources, target, rules)
    if searches is None:
        searches = normalise_searches(sources["search_facts"], rules)
    table = target.table(BUCKET_TABLE)
    table.replace(bucket_terms(searches, rules, approximate=approximate), **properties)
    return table


def publish_usage(
    sources: Sources,
    target: Target,
    rules: Rules = DEFAULT_RULES,
    approximate: bool = False,
    searches: DataFrame | None = None,
    **properties: Any,
) -> Table:
    """Overwrite the usage table. The full archive is appended, even where it overlaps live days."""
    table = target.table(USAGE_TABLE)
    rows = build_usage_rows(sources, rules, approximate, searches)
    table.replace(rows, sources["usage_archive"], **properties)
    return table


def publish_dashboard(
    sources: Sources,
    target: Target,
    rules: Rules = DEFAULT_RULES,
    approximate: bool = False,
    searches: DataFrame | None = None,
    **properties: Any,
) -> Table:
    """Overwrite the dashboard using the target's published buckets, and append the archive."""
    sources, rules = resolve_dashboard_inputs(sources, target, rules)
    labels = get_published_labels(sources, target, rules)
    rows = dashboard_rows(
        build_search_base_rows(sources, rules, searches=searches), labels, approximate
    )
    table = target.table(DASHBOARD_TABLE)
    table.replace(rows, sources["dashboard_archive"], **properties)
    return table


def search_volume_bucket(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    target_dir: str | None = None,
) -> DataFrame:
    """Publish each term's session count and volume bucket, from head to long tail.

    One row per term, including the null and empty terms. Tied terms share a bucket.
    """
    sources = Sources.from_folder(spark, data_dir)
    target = Target.at(spark, target_dir)
    return publish_buckets(sources, target, rules).read()


def search_volume_bucket_approx(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    target_dir: str | None = None,
) -> DataFrame:
    """Publish the buckets, estimating sessions with sketches to avoid shuffling search ids."""
    sources = Sources.from_folder(spark, data_dir)
    target = Target.at(spark, target_dir)
    return publish_buckets(sources, target, rules, approximate=True).read()


def search_usage_daily(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    target_dir: str | None = None,
) -> DataFrame:
    """Publish search, click and order metrics for each day's visitors.

    One row per visit day, platform and location, followed by the full usage archive.
    """
    sources = Sources.from_folder(spark, data_dir)
    target = Target.at(spark, target_dir)
    return publish_usage(sources, target, rules).read()


def search_usage_daily_approx(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    target_dir: str | None = None,
) -> DataFrame:
    """Publish daily usage with sessions deduplicated by short hashes; order counts stay exact."""
    sources = Sources.from_folder(spark, data_dir)
    target = Target.at(spark, target_dir)
    return publish_usage(sources, target, rules, approximate=True).read()


def search_dashboard(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    target_dir: str | None = None,
) -> DataFrame:
    """Publish the buckets, then the dashboard table, which holds the funnel at its finest grain.

    One row per day, platform, location, search type, origin, term, user type and set of intent
    flags, followed by the full dashboard archive.
    """
    sources = Sources.from_folder(spark, data_dir)
    target = Target.at(spark, target_dir)
    publish_buckets(sources, target, rules)
    return publish_dashboard(sources, target, rules).read()


def search_dashboard_approx(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    target_dir: str | None = None,
) -> DataFrame:
    """Publish exact buckets, then the dashboard with sessions deduplicated by hash."""
    sources = Sources.from_folder(spark, data_dir)
    target = Target.at(spark, target_dir)
    publish_buckets(sources, target, rules)
    return publish_dashboard(sources, target, rules, approximate=True).read()
