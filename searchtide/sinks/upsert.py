"""Upsert changed rows into a published table that has one row per key."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from searchtide.operators.lookup import KeyBloomFilter
from searchtide.sinks.table import Table


def upsert(
    table: Table,
    changes_df: DataFrame,
    key: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    **properties: Any,
) -> None:
    """Update rows with existing keys and insert rows with new keys.

    `merge_fn` takes the union of existing and changed rows and returns one row per key. In a
    partitioned table, only partitions that receive a change or contain a changed key are rewritten.
    Finding the latter requires scanning the table's keys, unless `key` includes the partition date.
    """
    if not table.exists():
        table.replace(merge_fn(changes_df), **properties)
    elif table.day_column is None:
        table.replace(merge_fn(table.read().unionByName(changes_df)), **properties)
    else:
        key_filter = KeyBloomFilter(changes_df, key)
        candidate_dfs = (
            [] if table.day_column in key else [key_filter.within(table.read())]
        )
        days = table.days_of(changes_df, *candidate_dfs)
        existing_df = table.read_computed(days)
        merged_df = merge_fn(key_filter.within(existing_df).unionByName(changes_df))
        table.replace_days(
            merged_df.unionByName(key_filter.without(existing_df)), days, **properties
        )
