"""Upsert jobs that keep the latest row per key from sources with duplicates and corrections.

The latest row is the maximum under a total ordering, computed by aggregation. This deduplicates
rows before the shuffle and makes upserts idempotent and independent of batch order.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from searchtide.marts.intent import SCORE_COLUMNS, key_scores_by_term
from searchtide.operators.combine import aggregate
from searchtide.sinks.table import Table
from searchtide.sinks.target import TableSpec, Target
from searchtide.sinks.upsert import upsert
from searchtide.sources.tables import Sources

CURRENT_SCORES = TableSpec("current_term_scores")
CURRENT_SEARCHES = TableSpec("current_search_facts", day_column="first_load_date")


def upsert_term_scores(batch: DataFrame, target: Target) -> Table:
    """Upsert the latest scores for each lowercased term, preferring higher scores on ties."""
    with target.exclusive():
        table = target.table(CURRENT_SCORES)
        upsert(table, key_scores_by_term(batch), ["search_term"], _get_latest_scores)
        return table


def upsert_search_facts(batch: DataFrame, target: Target) -> Table:
    """Upsert the entire latest row for each raw search event, preferring converted rows on ties.

    An event stays in the partition of its first load date, so a batch rewrites only its own
    partitions and those of the events that it corrects.
    """
    changes = batch.selectExpr(
        "*",
        "loaded_at AS first_loaded_at",
        "CAST(loaded_at AS date) AS first_load_date",
    )
    with target.exclusive():
        table = target.table(CURRENT_SEARCHES)
        upsert(table, changes, ["search_event_id"], _get_latest_searches)
        return table


def term_scores_upsert(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    loads: Sequence[datetime] = (datetime(2024, 3, 1),),
) -> DataFrame:
    """Upsert scores in batches split at the `loads` timestamps and return each term's latest row."""
    sources = Sources.from_folder(spark, data_dir)
    target = Target.at(spark, target_dir)
    for batch in _iter_load_batches(sources, "term_scores", loads):
        upsert_term_scores(batch, target)
    return target.table(CURRENT_SCORES).read()


def search_facts_upsert(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    loads: Sequence[datetime] = (datetime(2024, 3, 1),),
) -> DataFrame:
    """Upsert search events in batches split at the `loads` timestamps.

    Returns each event's first and latest load times and its latest conversion status.
    """
    sources = Sources.from_folder(spark, data_dir)
    target = Target.at(spark, target_dir)
    for batch in _iter_load_batches(sources, "search_facts", loads):
        upsert_search_facts(batch, target)
    events = target.table(CURRENT_SEARCHES).read()
    return events.select(
        "search_event_id", "first_loaded_at", "loaded_at", "is_search_converted"
    )


def _iter_load_batches(
    sources: Sources, table_name: str, loads: Sequence[datetime]
) -> Iterator[DataFrame]:
    for since, before in pairwise([None, *loads, None]):
        yield sources.loaded([table_name], since, before)[table_name]


def _get_latest_scores(rows: DataFrame) -> DataFrame:
    latest_expr = f"max(struct(loaded_at, {', '.join(SCORE_COLUMNS)}))"
    latest_scores = aggregate(rows, ["search_term"], {"winner": latest_expr}).select(
        "search_term", "winner.*"
    )
    return latest_scores.selectExpr(*rows.columns)


def _get_latest_searches(rows: DataFrame) -> DataFrame:
    first_load_aggs = {
        name: f"min({name})" for name in ("first_loaded_at", "first_load_date")
    }
    order_columns = ["loaded_at", "is_search_converted"]
    other_columns = [
        name
        for name in rows.columns
        if name not in ("search_event_id", *order_columns, *first_load_aggs)
    ]
    latest_expr = f"max(struct({', '.join(order_columns + other_columns)}))"
    events = aggregate(
        rows, ["search_event_id"], {"winner": latest_expr, **first_load_aggs}
    )
    return events.select("search_event_id", "winner.*", *first_load_aggs).selectExpr(
        *rows.columns
    )
