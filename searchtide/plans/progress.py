"""Track incremental load progress with per-source watermarks stored on a merge's ledger."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from searchtide.functions.dates import EPOCH
from searchtide.operators.combine import union_all
from searchtide.rules import Rules
from searchtide.sinks.ledger import Ledger
from searchtide.sinks.table import Table
from searchtide.sources.tables import Sources

# A load becomes visible one file at a time, and loads can arrive out of order. Each merge
# therefore rereads this lookback window before the source's watermark.
LOAD_OVERLAP = timedelta(hours=3)


class IncrementalLoader:
    """Reads the loads for one merge. Ledgers with the same watermarks share the results.

    Args:
        sources: the tables to read.
        source_names: the names of the tables that `extract` reads.
        extract: builds the input rows for the ledgers.
        rules: the business rules.
        before: exclusive upper bound on load time, or None for no bound.
    """

    def __init__(
        self,
        sources: Sources,
        source_names: Sequence[str],
        extract: Callable[[Sources, Rules], DataFrame],
        rules: Rules,
        before: datetime | None,
    ) -> None:
        self.rules = rules
        self._sources = sources
        self._names = source_names
        self._extract = extract
        self._before = before
        self._rows: dict[tuple[datetime | None, ...], DataFrame] = {}
        self._newest: dict[tuple[str, datetime | None], datetime | None] = {}

    def rows(self, since: Mapping[str, datetime]) -> DataFrame:
        """Apply `extract` to each source's loads from its `since` time onward, or all if unset."""
        cache_key = tuple(since.get(name) for name in self._names)
        if cache_key not in self._rows:
            self._rows[cache_key] = self._extract(
                self._loaded(self._names, since), self.rules
            )
        return self._rows[cache_key]

    def newest(
        self, source_names: Sequence[str], since: Mapping[str, datetime]
    ) -> dict[str, datetime]:
        """Return the latest load time of each named source with rows at or after its `since`."""
        if uncached := [
            name for name in source_names if (name, since.get(name)) not in self._newest
        ]:
            batch = self._loaded(uncached, since)
            load_times = union_all(
                batch[n].selectExpr(f"'{n}' AS name", "max(loaded_at)")
                for n in uncached
            )
            self._newest |= {
                (name, since.get(name)): ts for name, ts in load_times.collect()
            }
        return {
            name: ts
            for name in source_names
            if (ts := self._newest[name, since.get(name)])
        }

    def _loaded(
        self, source_names: Sequence[str], since: Mapping[str, datetime]
    ) -> Sources:
        sources = self._sources
        for name in source_names:
            sources = sources.loaded([name], since.get(name), self._before)
        return sources


def ingest_new_loads(
    ledger: Ledger,
    table: Table,
    loader: IncrementalLoader,
    source_names: Sequence[str],
    project: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Apply `project` to the new loads, write them to the ledger, and update source watermarks.

    The ledger is reset if the rules have changed or another job has replaced the table.
    """
    rules_repr = repr(loader.rules)
    can_resume = (
        ledger.accounted_in(table)
        and ledger.table.properties["under_rules"] == rules_repr
    )
    watermarks = _get_load_watermarks(ledger) if can_resume else {}
    since = {name: watermark - LOAD_OVERLAP for name, watermark in watermarks.items()}
    watermarks |= {
        name: max(ts, watermarks.get(name, ts))
        for name, ts in loader.newest(source_names, since).items()
    }
    write_entry = ledger.add if can_resume else ledger.restart
    loaded_until = {name: ts.isoformat() for name, ts in watermarks.items()}
    write_entry(
        project(loader.rows(since)), loaded_until=loaded_until, under_rules=rules_repr
    )


def filter_to_watermarks(
    ledger: Ledger, sources: Sources, source_names: Sequence[str]
) -> Sources:
    """Filter each named source to the rows loaded at or before its watermark."""
    watermarks = _get_load_watermarks(ledger)
    for name in source_names:
        before = (
            watermarks[name] + timedelta.resolution if name in watermarks else EPOCH
        )
        sources = sources.loaded([name], before=before)
    return sources


def build_dirty_day_properties(days: Iterable[date]) -> dict[str, list[str]]:
    """Return table properties listing the days that were rewritten since the last merge."""
    return {"out_of_step": sorted(day.isoformat() for day in days)}


def get_dirty_days(table: Table) -> set[date]:
    """Return the days that a merge must recompute because their inputs are unknown."""
    return {date.fromisoformat(day) for day in table.properties.get("out_of_step", [])}


def _get_load_watermarks(ledger: Ledger) -> dict[str, datetime]:
    """Return the latest ingested load time for each source that had rows."""
    watermarks = ledger.table.properties["loaded_until"]
    return {name: datetime.fromisoformat(ts) for name, ts in watermarks.items()}
