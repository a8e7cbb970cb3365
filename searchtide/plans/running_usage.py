"""Incrementally update a usage table by recomputing only the devices that have new events.

A group's counts are additive across devices. Each batch is therefore applied by aggregating the
affected device-days with and without the new events, and adding the delta to the stored subtotals.
"""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from searchtide.marts.usage import (
    DEVICE_DAY_KEYS,
    USAGE_KEYS,
    build_activity_rows,
    update_subtotals,
    usage_subtotals,
    compute_usage_totals,
    build_visit_rows,
)
from searchtide.operators.combine import union_all
from searchtide.operators.lineage import checkpoint
from searchtide.operators.lookup import KeyBloomFilter
from searchtide.rules import Rules
from searchtide.sinks.ledger import LedgerDelta, Ledger
from searchtide.sinks.target import TableSpec, Target
from searchtide.sources.tables import Sources


class IncrementalUsage:
    """Maintains a usage `table` along with the `events` ledger and subtotals it is derived from."""

    def __init__(self, target: Target, spec: TableSpec) -> None:
        self.table = target.table(spec)
        self.events = Ledger(
            target.table(TableSpec(f"{spec.name}_events", "dte", internal=True))
        )
        self._subtotals = target.table(
            TableSpec(f"{spec.name}_subtotals", "dte", internal=True)
        )

    def publish(
        self,
        archive: DataFrame | None = None,
        added: LedgerDelta | None = None,
        **properties: Any,
    ) -> None:
        """Apply all pending events. Nothing is written if there are no new events or properties.

        Pass the result of the last `events.add` call as `added` to avoid reading it back.
        """
        self._update_subtotals(added)
        last_entry = self.events.accounted_in(self.table)
        ledger_properties = self.events.receipt
        days = self.events.days_since(last_entry)
        rows = compute_usage_totals(self._subtotals.read_computed(days))
        if not last_entry:
            self.table.replace(rows, archive, **ledger_properties, **properties)
        elif days or properties:
            self.table.replace_days(rows, days, **ledger_properties, **properties)

    def _update_subtotals(self, added: LedgerDelta | None) -> None:
        last_entry = self.events.accounted_in(self._subtotals)
        ledger_properties = self.events.receipt
        days = self.events.days_since(last_entry)
        if not last_entry:
            self._subtotals.replace(
                _subtotals(self.events.on_days(days)), **ledger_properties
            )
        elif days:
            # After a failure, the subtotals can be more than one ledger entry behind.
            if added is None or added.since != last_entry:
                added = self.events.added_since(last_entry)
            affected = checkpoint(find_affected_events(added.earlier, added.new))
            before = _subtotals(affected)
            after = _subtotals(affected.unionByName(added.new))
            updated = update_subtotals(
                self._subtotals.read_computed(days), before, after
            )
            self._subtotals.replace_days(updated, days, **ledger_properties)


def usage_events(sources: Sources, rules: Rules) -> DataFrame:
    """Union visits, searches and orders from batch or streaming sources into one narrow schema."""
    visits = build_visit_rows(sources, rules).selectExpr("*", "true AS is_visit")
    return union_all(
        [
            visits,
            build_activity_rows(sources, rules).selectExpr("*", "false AS is_visit"),
        ]
    )


def find_affected_events(stored_events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Find the stored events that must be reaggregated with the new ones, using two scans.

    A full device-day is included if the device is *active* (has a new event) or shares an id with
    a new event. Other events that use an active device's earlier ids are also included, so that
    those ids are detected as shared.
    """
    events = KeyBloomFilter(new_events, DEVICE_DAY_KEYS).mark(
        stored_events, "is_active"
    )
    new_id_filter = KeyBloomFilter(new_events.filter("id IS NOT NULL"), ["dte", "id"])
    candidates = new_id_filter.mark(
        events.filter("id IS NOT NULL"), "is_reused"
    ).filter("is_active OR is_reused")
    link_keys = candidates.selectExpr("dte", "if(is_active, id, device_id) AS link")
    link_filter = KeyBloomFilter(link_keys, ["dte", "link"])
    for column in ("device_id", "id"):
        events = link_filter.mark(
            events.withColumn("link", col(column)), f"by_{column}"
        )
    is_affected = "is_active OR by_device_id OR (by_id AND id IS NOT NULL)"
    return events.filter(is_affected).select(*stored_events.columns)


def _subtotals(events: DataFrame) -> DataFrame:
    visits = events.filter("is_visit").select(*USAGE_KEYS, "device_id")
    return usage_subtotals(visits, events.filter("NOT is_visit"))
