"""Access source tables by name, regardless of where they are stored."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from searchtide.functions.dates import date_literal, in_time_range
from searchtide.sources.schemas import COLUMNS, SCHEMAS

# By default, the file source ignores new files more than a week older than the latest file.
_MAX_FILE_AGE = "36500d"
# The date of `loaded_at`. Enables partition pruning on sources that are partitioned by it.
LOAD_DATE = "load_date"


class Sources:
    """The source tables of one run: `sources["search_facts"]` returns a DataFrame.

    Each table is opened lazily and only once, so all steps of a run see the same files.
    """

    def __init__(
        self, spark: SparkSession, read_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._read = cache(read_table)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Read each table from the Parquet file or folder `<folder>/<name>.parquet`."""
        return cls(spark, lambda name: _read_parquet(spark.read, folder, name))

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> Sources:
        """Read each table from the catalog as `<namespace>.<name>`."""

        def read_table(name: str) -> DataFrame:
            df = spark.table(f"{namespace}.{name}")
            schema = StructType.fromDDL(SCHEMAS[name])
            return df.to(
                schema.add(df.schema[LOAD_DATE]) if _has_load_date(df) else schema
            )

        return cls(spark, read_table)

    def __getitem__(self, name: str) -> DataFrame:
        df = self._read(name)
        return df.drop(LOAD_DATE) if _has_load_date(df) else df

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy with the given tables overridden."""
        read_table = self._read
        return Sources(
            self.spark,
            lambda name: overrides[name] if name in overrides else read_table(name),
        )

    def landed(self, names: Iterable[str], folder: str) -> Sources:
        """Return a copy that reads the named tables from `folder`."""
        tables = {name: _read_parquet(self.spark.read, folder, name) for name in names}
        return self.replacing(**tables)

    def streaming(
        self, names: Iterable[str], folder: str, batch_files: int | None = None
    ) -> Sources:
        """Return a copy that reads the named tables as file streams from `folder`.

        `batch_files` limits the number of files per stream in each micro-batch.
        """

        def read_stream(name: str) -> DataFrame:
            reader = self.spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
            reader = reader.option("recursiveFileLookup", True)
            if batch_files:
                reader = reader.option("maxFilesPerTrigger", batch_files)
            return _read_parquet(reader, folder, name)

        return self.replacing(**{name: read_stream(name) for name in names})

    def loaded(
        self,
        names: Iterable[str],
        since: datetime | None = None,
        before: datetime | None = None,
    ) -> Sources:
        """Return a copy with the named tables filtered to `since <= loaded_at < before`."""
        return self.replacing(
            **{
                name: _filter_by_load_time(self._read(name), since, before)
                for name in names
            }
        )


def _filter_by_load_time(
    df: DataFrame, since: datetime | None, before: datetime | None
) -> DataFrame:
    if _has_load_date(df):
        inclusive_end = before - timedelta.resolution if before else datetime.max
        bounds = [
            date_literal(ts.date()) for ts in (since or datetime.min, inclusive_end)
        ]
        df = df.filter(f"{LOAD_DATE} BETWEEN {' AND '.join(bounds)}")
    return df.filter(in_time_range("loaded_at", since, before))


def _has_load_date(df: DataFrame) -> bool:
    return LOAD_DATE in df.columns


def _read_parquet(
    reader: DataFrameReader | DataStreamReader, folder: str, name: str
) -> DataFrame:
    df = reader.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
    partition_columns = set(df.columns) - {*COLUMNS[name], LOAD_DATE}
    return df.drop(*partition_columns) if partition_columns else df
