"""The output location that a set of jobs publishes tables to."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from searchtide.sinks.folders import Folder, create_scratch_folder
from searchtide.sinks.table import Table

LEASE_DURATION = timedelta(minutes=5)


class TargetBusyError(RuntimeError):
    """Another run is writing to the target."""


@dataclass(frozen=True)
class TableSpec:
    """The definition of a published table.

    Attributes:
        name: the table's name in the target.
        day_column: the non-null date column it is partitioned by, if any.
        internal: whether it holds internal job state, which is not registered in the catalog.
    """

    name: str
    day_column: str | None = None
    internal: bool = False

    def read(self, target: Target) -> DataFrame:
        """Read the latest version of this table from `target`."""
        return target.read(self.name)


class Target:
    """A folder with one subfolder per published table, plus the state of runs, merges and streams.

    If a catalog `schema` is set, each table can be queried as `<schema>.<table>` as soon as it is
    published, and that view always reflects the latest committed write.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        self.folder = Folder(spark, path)
        self.schema = schema

    @classmethod
    def at(
        cls, spark: SparkSession, path: str | None, schema: str | None = None
    ) -> Target:
        """Return the target at `path` if given, else a temporary target in the shared folder."""
        return cls(spark, path or create_scratch_folder(spark).path, schema)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, whether or not it has been published."""
        if spec.internal:
            return Table(self.folder / f"_{spec.name}", spec.day_column)
        return Table(self.folder / spec.name, spec.day_column, self._view(spec.name))

    def published(self) -> dict[str, Table]:
        """Return all published tables by name. Internal table names start with `_`."""
        tables = {name: self.table(TableSpec(name)) for name in self.folder.names()}
        return {name: table for name, table in tables.items() if table.exists()}

    def read(self, name: str) -> DataFrame:
        """Read a published table, through its catalog view if it has one."""
        view = self._view(name)
        return (
            self.folder.spark.table(view) if view else Table(self.folder / name).read()
        )

    def expose(self) -> None:
        """Sync catalog views, in case the catalog is new or a run was killed just after a write."""
        if self.schema:
            self.folder.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema}")
            for table in self.published().values():
                table.expose()

    @contextmanager
    def exclusive(self, lease: timedelta = LEASE_DURATION) -> Iterator[None]:
        """Hold an exclusive lock on the target, or raise `TargetBusyError` if it is already locked.

        A run creates its lock file before checking for others, so two runs can never both proceed.
        A heartbeat thread renews the lock; the lock of a killed run expires after `lease`.
        """
        locks = self.folder / "_claims"
        lease_seconds = lease.total_seconds()
        with locks.marker() as lock_name:
            heartbeats = locks.modified_at()
            now = heartbeats.pop(lock_name)
            if any(
                now - renewed_at < lease_seconds for renewed_at in heartbeats.values()
            ):
                raise TargetBusyError(f"Another run is writing to {self.folder.path}")
            stop_event = threading.Event()

            def renew_lease() -> None:
                while not stop_event.wait(lease_seconds / 5):
                    locks.write_text(lock_name, "")

            heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
            heartbeat_thread.start()
            try:
                self.expose()
                yield
            finally:
                stop_event.set()
                heartbeat_thread.join()

    def _view(self, name: str) -> str | None:
        return (
            f"{self.schema}.{name}"
            if self.schema and not name.startswith("_")
            else None
        )
