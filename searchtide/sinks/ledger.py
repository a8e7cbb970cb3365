"""Track the rows an incremental job has ingested and which are still unprocessed downstream."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from searchtide.functions.dates import in_dates
from searchtide.operators.combine import aggregate, union_all
from searchtide.operators.lineage import checkpoint
from searchtide.operators.lookup import KeyBloomFilter
from searchtide.sinks.table import Table


@dataclass(frozen=True)
class LedgerDelta:
    """The rows added to a ledger after a given entry.

    Attributes:
        since: the entry number that the delta starts after.
        new: the checkpointed rows of all later entries.
        earlier: the pre-existing rows in the same date partitions.
    """

    since: int
    new: DataFrame
    earlier: DataFrame


class Ledger:
    """A deduplicated, date-partitioned log of rows, each tagged with its `entry` number.

    A derived table commits the ledger's offset (`receipt`) together with its data. The rows `since`
    that offset are exactly those the table has not processed, even if a job fails between the two
    writes or a batch is replayed.

    Args:
        table: the backing table.
        key_columns: the deduplication key, all columns by default. If it includes the partition
            column, a batch is compared only with the rows in its own partitions.
    """

    def __init__(self, table: Table, key_columns: Sequence[str] | None = None) -> None:
        self.table = table
        self._identity = key_columns

    @property
    def receipt(self) -> dict[str, int]:
        """The current offset, as the properties that an up-to-date derived table commits."""
        return {"ledger_entry": self.table.properties.get("entry", 0)}

    def accounted_in(self, derived_table: Table) -> int:
        """Return the last entry a derived table has processed, or 0 if it needs a full rebuild."""
        entry = derived_table.properties.get("ledger_entry", 0)
        return (
            entry if entry >= self.table.properties.get("first_entry", entry + 1) else 0
        )

    def days_since(self, entry: int) -> set[date]:
        """Return the partition dates written to after `entry`."""
        latest_entries = self.table.properties["newest_entries"]
        return {
            date.fromisoformat(day)
            for day, number in latest_entries.items()
            if number > entry
        }

    def since(self, entry: int) -> DataFrame:
        """Return the rows added after `entry`."""
        return self.on_days(self.days_since(entry)).filter(f"entry > {entry}")

    def added_since(self, entry: int) -> LedgerDelta:
        """Return the rows added after `entry`, checkpointed, and their partitions' older rows."""
        previous_df = self.on_days(self.days_since(entry)).filter(f"entry <= {entry}")
        return LedgerDelta(entry, checkpoint(self.since(entry)), previous_df)

    def on_days(self, days: Collection[date]) -> DataFrame:
        """Return all rows in the given date partitions."""
        return self.table.read_computed(days)

    def restart(self, batch_df: DataFrame, **properties: Any) -> None:
        """Overwrite the ledger with this batch, invalidating all previous offsets."""
        entry_df, metadata = self._entered(
            self._distinct(batch_df), self.table.days_of(batch_df), {}
        )
        metadata["first_entry"] = metadata["entry"]
        self.table.replace(entry_df, arranged=self._is_daily, **metadata, **properties)

    def add(self, batch_df: DataFrame, **properties: Any) -> LedgerDelta | None:
        """Append a batch's new rows. Stored rows are shuffled only if they are likely duplicates.

        The batch is evaluated several times, so persist it if it is expensive. Returns the delta
        so that callers need not read it back, or None if this is the ledger's first entry.
        """
        if not self.table.exists():
            self.restart(batch_df, **properties)
            return None
        existing_df = self.table.read_computed(
            self.table.days_of(batch_df) if self._is_daily else None
        )
        candidates_df = KeyBloomFilter(
            batch_df, self._identity or batch_df.columns
        ).within(existing_df)
        if self._is_daily:
            # Range partitioning samples its input, which would scan the stored partitions twice.
            candidates_df = checkpoint(candidates_df)
        new_df = checkpoint(self._distinct(batch_df, candidates_df))
        days = self.table.days_of(new_df)
        entry_df, metadata = self._entered(
            new_df, days, self.table.properties["newest_entries"]
        )
        self.table.append(
            entry_df, days, arranged=self._is_daily, **metadata, **properties
        )
        previous_df = existing_df.filter(in_dates(self.table.day_column, days))
        return LedgerDelta(metadata["entry"] - 1, entry_df, previous_df)

    def restate(self, rows: DataFrame, days: Collection[date]) -> None:
        """Overwrite `days` with `rows` as a new entry. Derived tables must recompute those days."""
        deduped_df = rows.dropDuplicates(self._identity)
        entry_df, metadata = self._entered(
            deduped_df, days, self.table.properties["newest_entries"]
        )
        self.table.replace_days(entry_df, days, **metadata)

    @property
    def _is_daily(self) -> bool:
        return not self._identity or self.table.day_column in self._identity

    def _distinct(
        self, batch_df: DataFrame, existing_df: DataFrame | None = None
    ) -> DataFrame:
        """Deduplicate the batch and drop already stored rows in a single shuffle.

        If the key includes the partition column, that shuffle also range-partitions the result.
        """
        key_columns = self._identity or batch_df.columns
        flagged_df = batch_df.selectExpr("*", "true AS _is_new")
        if existing_df is not None:
            flagged_df = union_all(
                [flagged_df, existing_df.selectExpr(*key_columns, "false AS _is_new")]
            )
        if self._is_daily:
            flagged_df = self.table.arrange(flagged_df, key_columns)
        value_aggs = {
            name: f"first({name})"
            for name in batch_df.columns
            if name not in key_columns
        }
        deduped_df = aggregate(
            flagged_df, key_columns, {"_is_new": "min(_is_new)", **value_aggs}
        )
        return deduped_df.filter("_is_new").select(*batch_df.columns)

    def _entered(
        self, rows: DataFrame, days: Collection[date], latest_entries: dict[str, int]
    ) -> tuple[DataFrame, dict[str, Any]]:
        entry = self.table.properties.get("entry", 0) + 1
        latest_entries = latest_entries | {day.isoformat(): entry for day in days}
        return rows.selectExpr("*", f"{entry} AS entry"), {
            "entry": entry,
            "newest_entries": latest_entries,
        }
