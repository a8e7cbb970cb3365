"""A versioned Parquet table with immutable data files and atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Instead, each write
goes to a new folder, and only after it succeeds is a numbered manifest committed, listing the
folders that make up the new version::

    <table>/builds/<id>/part-*.parquet
    <table>/versions/00000007.json

A failed write commits no manifest and leaves the table unchanged. The manifest also stores the
job's progress (its *properties*), so data and progress are always consistent.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from searchtide.functions.dates import in_dates
from searchtide.operators.combine import union_all
from searchtide.operators.concurrency import map_concurrently
from searchtide.operators.packing import shuffle_packed
from searchtide.sinks.folders import Folder

# Compact incremental builds once there are more than this many, to keep reads fast.
MAX_BUILDS = 16


@dataclass(frozen=True)
class Build:
    """The output folder of one write.

    Attributes:
        name: the folder's name.
        days: the date partitions it covers, or None for a full-table write.
        superseded: the date partitions overwritten by later builds.
        is_archive: whether it holds historical data that partition overwrites must preserve.
        writes: the number of writes compacted into it.
    """

    name: str
    days: frozenset[date] | None = None
    superseded: frozenset[date] = frozenset()
    is_archive: bool = False
    writes: int = 1

    def serves(self, days: Iterable[date]) -> frozenset[date]:
        """Return the subset of `days` for which this build may hold active, non-archive rows."""
        candidate_days = frozenset(() if self.is_archive else days) - self.superseded
        return candidate_days if self.days is None else candidate_days & self.days

    def is_current(self, day_column: str | None) -> str:
        """Return a SQL predicate matching this build's rows that have not been superseded."""
        if self.days is None:
            return f"NOT {in_dates(day_column, self.superseded)}"
        return in_dates(day_column, self.days - self.superseded)


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 is the state before the first write."""

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    day_column: str | None = None
    builds: tuple[Build, ...] = ()
    properties: dict[str, Any] = field(default_factory=dict)

    def to_json(self) -> str:
        """Serialize this version to a JSON manifest."""
        return json.dumps(
            asdict(self), indent=1, default=lambda days: sorted(map(str, days))
        )

    @classmethod
    def from_json(cls, text: str) -> Version:
        """Deserialize a version from a JSON manifest."""
        manifest = json.loads(text)
        for build in manifest["builds"]:
            for key in ("days", "superseded"):
                if build[key] is not None:
                    build[key] = frozenset(map(date.fromisoformat, build[key]))
        return cls(
            **{
                **manifest,
                "builds": tuple(Build(**build) for build in manifest["builds"]),
            }
        )


class Table:
    """A published table, overwritten in full or, if it has a `day_column`, by date partition.

    If `view` is set, every write ends by updating that catalog view to the new version.
    """

    def __init__(
        self, folder: Folder, day_column: str | None = None, view: str | None = None
    ) -> None:
        self.day_column = day_column
        self._view = view
        self._spark = folder.spark
        self._builds = folder / "builds"
        self._versions = folder / "versions"
        self._known = Version()

    @property
    def version(self) -> Version:
        """The latest committed version of the table."""
        if not self._known.number and (names := self._versions.names()):
            self._known = Version.from_json(self._versions.read_text(names[-1]))
        while self._versions.has(_format_version_filename(self._known.number + 1)):
            self._known = self._load(self._known.number + 1)
        return self._known

    @property
    def properties(self) -> dict[str, Any]:
        """The job metadata committed with writes since the last full overwrite."""
        return self.version.properties

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version.number > 0

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read all rows of the given version, or of the latest version by default."""
        version = self._load(version_number) if version_number else self.version
        return self._read(version, version.builds)

    def read_computed(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the non-archive rows, optionally limited to the given date partitions."""
        version = self.version
        builds = [build for build in version.builds if not build.is_archive]
        if days is not None:
            builds = [Build(build.name, build.serves(days)) for build in builds]
        return self._read(version, _filter_active_builds(builds))

    def days_of(self, *dfs: DataFrame) -> set[date]:
        """Collect the distinct partition dates in `dfs`. The result is small: one value per day."""
        days_df = union_all(df.select(self.day_column) for df in dfs).distinct()
        return {row[0] for row in days_df.collect()}

    def arrange(self, rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Range-partition rows evenly by date and `key_columns`, co-locating equal keys.

        The result can be grouped by these columns and written as `arranged` with no extra shuffle.
        """
        return rows.repartitionByRange(*dict.fromkeys([self.day_column, *key_columns]))

    def replace(
        self,
        rows: DataFrame,
        archive: DataFrame | None = None,
        *,
        arranged: bool = False,
        **properties: Any,
    ) -> None:
        """Overwrite the table with `rows` plus `archive`, whose missing columns are set to null."""
        partitioned_df = rows if arranged else self._by_day(rows)
        if archive is None:
            builds = [Build(self._write(partitioned_df))]
        else:
            aligned_df = self._by_day(
                rows.limit(0).unionByName(archive, allowMissingColumns=True)
            )
            computed_name, archive_name = map_concurrently(
                self._spark, self._write, [partitioned_df, aligned_df]
            )
            builds = [Build(computed_name), Build(archive_name, is_archive=True)]
        self._commit(self.version, rows, builds, properties)

    def replace_days(
        self, rows: DataFrame, days: Collection[date], **properties: Any
    ) -> None:
        """Overwrite the non-archive rows of `days` with `rows`. Other partitions are untouched."""
        self._add(self._by_day(rows), days, days, properties)

    def append(
        self,
        rows: DataFrame,
        days: Collection[date],
        *,
        arranged: bool = False,
        **properties: Any,
    ) -> None:
        """Append `rows`, whose partition dates must be listed in `days`."""
        self._add(rows if arranged else self._by_day(rows), days, (), properties)

    def expose(self) -> None:
        """Point the table's catalog view, if it has one, at the latest version."""
        if self._view is None:
            return
        version = self.version
        columns = ", ".join(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in version.columns.items()
        )
        selects = [
            f"SELECT {columns} FROM parquet.`{self._path(build)}`"
            f" WHERE {build.is_current(version.day_column)}"
            for build in version.builds
            if set((self._builds / build.name).names()) - {"_SUCCESS"}
        ]
        # Replacing a view drops it first. Use ALTER so that readers never find it missing.
        command = "ALTER" if self._spark.catalog.tableExists(self._view) else "CREATE"
        query = " UNION ALL ".join(selects) or _build_empty_query(version)
        self._spark.sql(f"{command} VIEW {self._view} AS {query}")

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List build folders that no retained version references, for a retention job to expire."""
        latest = self.version.number
        retained = range(max(latest - keep_versions, 0) + 1, latest + 1)
        referenced = {
            build.name for number in retained for build in self._load(number).builds
        }
        return [
            (self._builds / name).path
            for name in self._builds.names()
            if name not in referenced
        ]

    def tidy(self, keep_versions: int) -> None:
        """Delete the `unused_folders` that were written by this instance."""
        self._builds.remove_own(self.unused_folders(keep_versions))

    def _add(
        self,
        rows: DataFrame,
        days: Collection[date],
        replaced_days: Collection[date],
        properties: dict,
    ) -> None:
        version = self.version
        builds = [
            replace(build, superseded=build.superseded | build.serves(replaced_days))
            for build in version.builds
        ]
        if days:
            builds.append(Build(self._write(rows), frozenset(days)))
        self._commit(
            version,
            rows,
            _filter_active_builds(builds),
            version.properties | properties,
        )
        self._compact()

    def _compact(self) -> None:
        """Compact only the smaller half of the incremental builds to limit write amplification."""
        version = self.version
        incremental_builds = [
            build for build in version.builds if build.days is not None
        ]
        if len(incremental_builds) <= MAX_BUILDS:
            return
        to_compact = sorted(incremental_builds, key=lambda build: build.writes)[
            : MAX_BUILDS // 2 + 1
        ]
        df = self._by_day(self._read(version, to_compact))
        days = frozenset().union(
            *(build.days - build.superseded for build in to_compact)
        )
        compacted = Build(
            self._write(df), days, writes=sum(build.writes for build in to_compact)
        )
        remaining = [build for build in version.builds if build not in to_compact]
        self._commit(version, df, [*remaining, compacted], version.properties)

    def _by_day(self, rows: DataFrame) -> DataFrame:
        """Repartition by date so that each task does not write a file for every date."""
        day_column = self.day_column
        if day_column is None:
            return rows
        # The rebalance hint is ignored without AQE, which stateful streaming queries disable.
        if rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() != "true":
            return self.arrange(rows, rows.columns)
        return shuffle_packed(
            rows, lambda df: df.hint("rebalance", day_column), [day_column]
        )

    def _write(self, rows: DataFrame) -> str:
        name = self._builds.new_name()
        path = (self._builds / name).path
        if self.day_column is None:
            rows.write.parquet(path)
        else:
            rows.write.partitionBy(self.day_column).parquet(path)
        return name

    def _commit(
        self, base: Version, rows: DataFrame, builds: Iterable[Build], properties: dict
    ) -> None:
        """Commit the version after `base`, failing on a concurrent commit to avoid lost updates."""
        number = base.number + 1
        version = Version(
            number, dict(rows.dtypes), self.day_column, tuple(builds), properties
        )
        self._versions.publish_text(_format_version_filename(number), version.to_json())
        self._known = version
        self.expose()

    def _load(self, number: int) -> Version:
        return Version.from_json(
            self._versions.read_text(_format_version_filename(number))
        )

    def _read(self, version: Version, builds: Collection[Build]) -> DataFrame:
        if not version.number:
            raise FileNotFoundError(f"Nothing is published in {self._versions.path}")
        if not builds:
            return self._spark.sql(_build_empty_query(version))
        reader = self._spark.read.schema(
            ", ".join(map(" ".join, version.columns.items()))
        )
        df = union_all(
            reader.parquet(self._path(build)).filter(
                build.is_current(version.day_column)
            )
            for build in builds
        )
        return df.selectExpr(*version.columns)

    def _path(self, build: Build) -> str:
        return (self._builds / build.name).path


def _build_empty_query(version: Version) -> str:
    nulls = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in version.columns.items()
    )
    return f"SELECT {nulls} WHERE false"


def _format_version_filename(number: int) -> str:
    return f"{number:08d}.json"


def _filter_active_builds(builds: Iterable[Build]) -> list[Build]:
    return [
        build for build in builds if build.days is None or build.days - build.superseded
    ]
