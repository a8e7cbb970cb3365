"""Incrementally update the reporting tables with the rows loaded since the last run.

Each merge ingests the new loads before `loaded_before` (all by default) into a ledger of narrow,
deduplicated rows, then syncs its table with that ledger. This avoids rereading earlier loads and
makes merges idempotent and safe to retry after an interruption. A table with no recorded progress
is fully rebuilt.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from searchtide.functions.dates import in_dates
from searchtide.marts.dashboard import (
    CELL_KEYS,
    dashboard_rows,
    relabel,
    find_relabelled_terms,
    build_term_labels,
)
from searchtide.marts.searches import normalise_searches
from searchtide.marts.usage import USAGE_SOURCES
from searchtide.marts.volume import add_sessions
from searchtide.operators.combine import union_all
from searchtide.operators.lineage import checkpoint
from searchtide.operators.lookup import KeyBloomFilter, lookup
from searchtide.plans.progress import (
    IncrementalLoader,
    filter_to_watermarks,
    get_dirty_days,
    build_dirty_day_properties,
    ingest_new_loads,
)
from searchtide.plans.publish import (
    BUCKET_TABLE,
    DASHBOARD_TABLE,
    USAGE_TABLE,
    resolve_dashboard_inputs,
)
from searchtide.plans.running_usage import IncrementalUsage, usage_events
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sinks.ledger import Ledger
from searchtide.sinks.table import Table
from searchtide.sinks.target import TableSpec, Target
from searchtide.sources.tables import Sources

# The (term, search id) pairs already counted in the bucket table.
COUNTED_SESSIONS = TableSpec("counted_sessions", day_column="load_date", internal=True)
# The search rows needed to recompute a dashboard cell.
DASHBOARD_SEARCHES = TableSpec("dashboard_searches", day_column="dte", internal=True)
# Snapshot of the term labels applied by a merge, used by the next merge to detect changes.
DASHBOARD_LABELS = TableSpec("dashboard_labels", internal=True)

_DASHBOARD_SOURCES = ("search_facts", "term_scores")
# District names are only joined in at aggregation time, and two districts may share a name.
_CELL_GROUP_KEYS = [key for key in CELL_KEYS if key != "district_name"]
_OUTCOME_COLUMNS = (
    "is_search_clicked",
    "first_clicked_position",
    "is_search_converted",
    "first_converted_position",
    "num_store_results",
)


def merge_usage(
    sources: Sources,
    target: Target,
    rules: Rules = DEFAULT_RULES,
    loaded_before: datetime | None = None,
) -> Table:
    """Merge new visits, searches and orders into the usage groups that their devices visited."""
    with target.exclusive():
        usage = IncrementalUsage(target, USAGE_TABLE)
        ledger, table = usage.events, usage.table
        loader = IncrementalLoader(
            sources, USAGE_SOURCES, usage_events, rules, loaded_before
        )
        ingest_new_loads(ledger, table, loader, USAGE_SOURCES)
        usage.publish(sources["usage_archive"])
        return table


def merge_buckets(
    sources: Sources,
    target: Target,
    rules: Rules = DEFAULT_RULES,
    loaded_before: datetime | None = None,
) -> Table:
    """Add newly loaded sessions to the per-term counts and reassign all buckets."""
    with target.exclusive():
        sources, rules = resolve_dashboard_inputs(sources, target, rules)
        loader = IncrementalLoader(
            sources, ["search_facts"], _extract_searches, rules, loaded_before
        )
        return _merge_bucket_loads(loader, target, rules)


def merge_dashboard(
    sources: Sources,
    target: Target,
    rules: Rules = DEFAULT_RULES,
    loaded_before: datetime | None = None,
) -> Table:
    """Update the buckets, then restate the affected dashboard cells and terms.

    Only cells with new searches are recomputed; all other counts are preserved. Terms whose bucket
    or flags changed are relabelled without reading any searches.
    """
    with target.exclusive():
        sources, rules = resolve_dashboard_inputs(sources, target, rules)
        loader = IncrementalLoader(
            sources, ["search_facts"], _materialize_searches, rules, loaded_before
        )
        buckets = _merge_bucket_loads(loader, target, rules)
        table = target.table(DASHBOARD_TABLE)
        ledger = Ledger(target.table(DASHBOARD_SEARCHES))
        ingest_new_loads(ledger, table, loader, _DASHBOARD_SOURCES, _drop_load_time)
        ingested_sources = filter_to_watermarks(ledger, sources, _DASHBOARD_SOURCES)
        labels = checkpoint(
            build_term_labels(buckets.read(), ingested_sources["term_scores"], rules)
        )
        labels_table = target.table(DASHBOARD_LABELS)
        if ledger.accounted_in(table):
            if dirty_days := get_dirty_days(table):
                searches = _extract_searches(ingested_sources, rules).filter(
                    in_dates("dte", dirty_days)
                )
                ledger.restate(_drop_load_time(searches), dirty_days)
            _restate_dashboard(table, ledger, sources, labels_table, labels)
        else:
            rows = _aggregate_dashboard_cells(ledger.since(0), sources, labels)
            table.replace(
                rows,
                sources["dashboard_archive"],
                **_save_labels(ledger, labels_table, labels),
            )
        return table


def join_previous_buckets(buckets: DataFrame, previous_buckets: DataFrame) -> DataFrame:
    """Left join each term's previous session count and bucket, which are null for new terms."""
    previous = previous_buckets.selectExpr(
        "search_term",
        "search_sessions AS previous_sessions",
        "volume_bucket AS previous_bucket",
    )
    return lookup(buckets, previous, ["search_term"], null_safe=True)


def usage_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    target_dir: str | None = None,
    loads: Sequence[datetime] = (datetime(2024, 3, 1), datetime(2024, 3, 16)),
) -> DataFrame:
    """Build the usage table incrementally: merge up to each cutoff in `loads`, then the rest."""
    sources = Sources.from_folder(spark, data_dir)
    target = Target.at(spark, target_dir)
    for cutoff in loads:
        merge_usage(sources, target, rules, loaded_before=cutoff)
    return merge_usage(sources, target, rules).read()


def volume_bucket_incremental(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    target_dir: str | None = None,
    first_load: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Bucket the searches loaded before `first_load`, merge the rest, and compare the results."""
    sources = Sources.from_folder(spark, data_dir)
    target = Target.at(spark, target_dir)
    previous_buckets = merge_buckets(
        sources, target, rules, loaded_before=first_load
    ).read()
    return join_previous_buckets(
        merge_buckets(sources, target, rules).read(), previous_buckets
    )


def dashboard_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    target_dir: str | None = None,
    loads: Sequence[datetime] = (datetime(2024, 3, 1),),
) -> DataFrame:
    """Build the dashboard incrementally: merge up to each cutoff in `loads`, then the rest."""
    sources = Sources.from_folder(spark, data_dir)
    target = Target.at(spark, target_dir)
    for cutoff in loads:
        merge_dashboard(sources, target, rules, loaded_before=cutoff)
    return merge_dashboard(sources, target, rules).read()


def _extract_searches(sources: Sources, rules: Rules) -> DataFrame:
    searches = normalise_searches(sources["search_facts"], rules)
    return searches.select(
        *_CELL_GROUP_KEYS, "district_id", "search_id", *_OUTCOME_COLUMNS, "loaded_at"
    )


def _materialize_searches(sources: Sources, rules: Rules) -> DataFrame:
    """Checkpoint the batch to avoid source rescans, as two ledgers each evaluate it repeatedly."""
    return checkpoint(_extract_searches(sources, rules))


def _drop_load_time(loaded: DataFrame) -> DataFrame:
    return loaded.drop("loaded_at")


def _aggregate_dashboard_cells(
    searches: DataFrame, sources: Sources, labels: DataFrame
) -> DataFrame:
    return dashboard_rows(
        lookup(searches, sources["districts"], ["district_id"]), labels
    )


def _save_labels(
    searches: Ledger, labels_table: Table, labels: DataFrame
) -> dict[str, int]:
    """Save the labels and return dashboard properties with the ledger offset and labels version."""
    labels_table.replace(labels)
    return {**searches.receipt, "labels_version": labels_table.version.number}


def _restate_dashboard(
    table: Table,
    searches: Ledger,
    sources: Sources,
    labels_table: Table,
    labels: DataFrame,
) -> None:
    """Recompute cells with new searches, relabel changed terms, and preserve all other rows."""
    last_entry = searches.accounted_in(table)
    recomputed_days = searches.days_since(last_entry)
    cell_filter = KeyBloomFilter(searches.since(last_entry), _CELL_GROUP_KEYS)
    previous_labels = labels_table.read(table.properties["labels_version"])
    term_filter = KeyBloomFilter(
        find_relabelled_terms(previous_labels, labels), ["search_term"]
    )
    days = recomputed_days | table.days_of(term_filter.within(table.read_computed()))
    if not days:
        return
    recomputed = _aggregate_dashboard_cells(
        cell_filter.within(searches.on_days(recomputed_days)), sources, labels
    )
    # The Bloom filter can return false positives, so only drop cells from the recomputed days.
    clean_days = days - get_dirty_days(table)
    unaffected_cells = cell_filter.without(
        table.read_computed(clean_days & recomputed_days)
    )
    retained = unaffected_cells.unionByName(
        table.read_computed(clean_days - recomputed_days)
    )
    rows = union_all(
        [
            recomputed,
            relabel(term_filter.within(retained), labels),
            term_filter.without(retained),
        ]
    )
    table.replace_days(
        rows,
        days,
        **_save_labels(searches, labels_table, labels),
        **build_dirty_day_properties([]),
    )


def _merge_bucket_loads(
    loads: IncrementalLoader, target: Target, rules: Rules
) -> Table:
    table = target.table(BUCKET_TABLE)
    ledger = Ledger(target.table(COUNTED_SESSIONS), ["search_term", "search_id"])
    ingest_new_loads(ledger, table, loads, ["search_facts"], _select_term_sessions)
    last_entry = ledger.accounted_in(table)
    if not last_entry or ledger.days_since(last_entry):
        new_sessions = ledger.since(last_entry).selectExpr(
            "search_term", "if(search_id IS NULL, 0L, 1L) AS search_sessions"
        )
        table.replace(
            add_sessions(table.read() if last_entry else None, new_sessions, rules),
            **ledger.receipt,
        )
    return table


def _select_term_sessions(loaded: DataFrame) -> DataFrame:
    return loaded.selectExpr("search_term", "search_id", "date(loaded_at) AS load_date")
