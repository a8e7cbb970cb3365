"""Maintain dashboard history by backfilling date ranges and archiving closed months."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from searchtide.functions.dates import date_literal
from searchtide.marts.dashboard import dashboard_rows
from searchtide.marts.searches import build_search_base_rows
from searchtide.plans.progress import get_dirty_days, build_dirty_day_properties
from searchtide.plans.publish import (
    DASHBOARD_TABLE,
    ROLLED_ARCHIVE,
    resolve_dashboard_inputs,
    publish_buckets,
    publish_dashboard,
    get_published_labels,
)
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sinks.table import Table
from searchtide.sinks.target import Target
from searchtide.sources.tables import Sources


def backfill_dashboard(
    sources: Sources,
    target: Target,
    first: date,
    last: date,
    rules: Rules = DEFAULT_RULES,
) -> Table:
    """Recompute the days from `first` to `last` inclusive, using the currently published buckets.

    Other days and archived rows are left unchanged, even if they have late-arriving searches.
    """
    if last < first:
        raise ValueError(f"The range ends on {last}, before it begins on {first}")
    with target.exclusive():
        sources, rules = resolve_dashboard_inputs(sources, target, rules)
        dashboard = target.table(DASHBOARD_TABLE)
        if not dashboard.exists():
            raise FileNotFoundError(
                f"{target.folder.path} has no dashboard to backfill"
            )
        days = {
            first + timedelta(days=offset) for offset in range((last - first).days + 1)
        }
        labels = get_published_labels(sources, target, rules)
        rows = dashboard_rows(build_search_base_rows(sources, rules, days), labels)
        dashboard.replace_days(
            rows, days, **build_dirty_day_properties(days | get_dirty_days(dashboard))
        )
        return dashboard


def roll_archive_forward(
    sources: Sources, target: Target, cutoff: date, rules: Rules = DEFAULT_RULES
) -> Table:
    """Archive the published dashboard rows before `cutoff` and rebuild only from that date onward.

    The new archive is written to the target with the cutoff as a table property, and all later
    refreshes and merges use both. The source archive is never modified.
    """
    with target.exclusive():
        current_cutoff = resolve_dashboard_inputs(sources, target, rules)[1].cutoff
        if cutoff < current_cutoff:
            raise ValueError(
                f"The cutoff is {current_cutoff} and cannot move back to {cutoff}"
            )
        if cutoff > current_cutoff:
            archive_rows = (
                target.table(DASHBOARD_TABLE)
                .read()
                .filter(f"dte < {date_literal(cutoff)}")
            )
            target.table(ROLLED_ARCHIVE).replace(
                archive_rows, cutoff=cutoff.isoformat()
            )
        publish_buckets(sources, target, rules)
        return publish_dashboard(sources, target, rules)


def dashboard_backfill(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    target_dir: str | None = None,
    first: date = date(2024, 1, 25),
    last: date = date(2024, 2, 7),
    published_at: datetime = datetime(2024, 2, 1),
) -> DataFrame:
    """Publish the dashboard as of `published_at`, then backfill a date range."""
    sources = Sources.from_folder(spark, data_dir)
    target = Target.at(spark, target_dir)
    snapshot = sources.loaded(["search_facts"], before=published_at)
    publish_buckets(snapshot, target, rules)
    publish_dashboard(snapshot, target, rules)
    return backfill_dashboard(sources, target, first, last, rules).read()


def archive_roll_forward(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    target_dir: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Advance the archive cutoff, publishing the dashboard first if it does not exist yet."""
    sources = Sources.from_folder(spark, data_dir)
    target = Target.at(spark, target_dir)
    if not target.table(DASHBOARD_TABLE).exists():
        publish_buckets(sources, target, rules)
        publish_dashboard(sources, target, rules)
    return roll_archive_forward(sources, target, cutoff, rules).read()
