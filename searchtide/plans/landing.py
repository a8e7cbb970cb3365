"""Land event sources partitioned by load date, so that merges and streams read only new loads."""

from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from searchtide.operators.combine import aggregate, union_all
from searchtide.operators.concurrency import map_concurrently
from searchtide.sinks.target import Target
from searchtide.sources.tables import LOAD_DATE, Sources

# Maps each landed table to its event time column.
EVENT_TIME_COLUMNS = {
    "search_facts": "search_event_start_ts",
    "attribution_events": "conversion_event_time",
    "daily_visitors": "event_date",
}
_WITH_LOAD_DATE = ("*", f"date(loaded_at) AS {LOAD_DATE}")


def land_sources(
    sources: Sources,
    target: Target,
    since: datetime | None = None,
    before: datetime | None = None,
) -> Sources:
    """Append a range of loads to `<target>/<table>.parquet` and return sources that read from it.

    Writes are append-only, so the directories can serve as streaming sources. Rows that have
    already landed are excluded with `exceptAll`, which preserves duplicate counts and makes a
    batch idempotent and safe to retry after an interruption.
    """
    with target.exclusive():
        land = partial(_land_table, sources, target, since, before)
        map_concurrently(sources.spark, land, list(EVENT_TIME_COLUMNS))
    return sources.landed(EVENT_TIME_COLUMNS, target.folder.path)


def describe_loads(sources: Sources) -> DataFrame:
    """Return the row count, latest load time and event date range per table and load date."""
    loads = union_all(
        sources[name].selectExpr(
            f"'{name}' AS table_name", "loaded_at", f"date({time_column}) AS dte"
        )
        for name, time_column in EVENT_TIME_COLUMNS.items()
    )
    measures = {
        "row_count": "count(*)",
        "last_loaded_at": "max(loaded_at)",
        "first_dte": "min(dte)",
        "last_dte": "max(dte)",
    }
    return aggregate(
        loads.selectExpr(*_WITH_LOAD_DATE), ["table_name", LOAD_DATE], measures
    )


def source_landing(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    loads: tuple[datetime, ...] = (datetime(2024, 3, 1, 12),),
) -> DataFrame:
    """Land searches, conversions and visits in batches split at `loads`, and return a summary."""
    sources = Sources.from_folder(spark, data_dir)
    target = Target.at(spark, target_dir)
    for since, before in pairwise([None, *loads, None]):
        landed_sources = land_sources(sources, target, since, before)
    return describe_loads(landed_sources)


def _land_table(
    sources: Sources,
    target: Target,
    since: datetime | None,
    before: datetime | None,
    name: str,
) -> None:
    rows = sources.loaded([name], since, before)[name]
    folder = target.folder / f"{name}.parquet"
    if folder.names():
        existing = sources.landed([name], target.folder.path).loaded(
            [name], since, before
        )[name]
        rows = rows if existing.isEmpty() else rows.exceptAll(existing)
    rebalanced = rows.selectExpr(*_WITH_LOAD_DATE).hint("rebalance", LOAD_DATE)
    rebalanced.write.mode("append").partitionBy(LOAD_DATE).parquet(folder.path)
