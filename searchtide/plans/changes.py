"""Change data feed for dashboard refreshes, so downstream copies can load incrementally."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from searchtide.marts.dashboard import (
    DASHBOARD_KEYS,
    DASHBOARD_MEASURES,
    computed_dashboard,
)
from searchtide.operators.combine import aggregate
from searchtide.operators.concurrency import map_concurrently
from searchtide.operators.packing import shuffle_packed
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sinks.target import TableSpec, Target
from searchtide.sources.tables import Sources

DASHBOARD_CHANGES = TableSpec("search_dashboard_changes", day_column="dte")

# Even for a hot term, the rows per day are bounded by the number of locations and search types.
_DAILY_TERM_KEYS = ("dte", "search_term")


def compare_dashboards(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the groups that differ between two computed dashboards, treating null keys as equal.

    `change_type` is 'insert' or 'update' with the new measures, or 'delete' with the old ones.
    """
    combined = old_df.selectExpr("*", "false AS is_new").unionByName(
        new_df.selectExpr("*", "true AS is_new")
    )
    aggs = {"in_old": "NOT min(is_new)", "in_new": "max(is_new)"}
    for name in DASHBOARD_MEASURES:
        aggs |= {
            f"old_{name}": f"min_by({name}, is_new)",
            name: f"max_by({name}, is_new)",
        }
    measures_equal = " AND ".join(
        f"old_{name} <=> {name}" for name in DASHBOARD_MEASURES
    )
    change_type = "if(in_old, if(in_new, 'update', 'delete'), 'insert')"
    # A group has one row per build, so aggregating before the shuffle would only widen the rows.
    combined = shuffle_packed(
        combined, lambda packed: packed.repartition(*_DAILY_TERM_KEYS), _DAILY_TERM_KEYS
    )
    changed = aggregate(combined, DASHBOARD_KEYS, aggs).filter(
        f"NOT (in_old AND in_new AND {measures_equal})"
    )
    return changed.selectExpr(
        f"{change_type} AS change_type", *DASHBOARD_KEYS, *DASHBOARD_MEASURES
    )


def dashboard_change_feed(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    target_dir: str | None = None,
    old_before: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Publish the dashboard rows inserted, updated or deleted by loads at or after `old_before`.

    A term whose bucket or flags change appears as deletes and inserts.
    """
    sources = Sources.from_folder(spark, data_dir)
    snapshots = [
        sources.loaded(["search_facts", "term_scores"], before=old_before),
        sources,
    ]
    old_df, new_df = map_concurrently(
        spark, lambda snapshot: computed_dashboard(snapshot, rules), snapshots
    )
    table = Target.at(spark, target_dir).table(DASHBOARD_CHANGES)
    table.replace(compare_dashboards(old_df, new_df))
    return table.read()
