"""Materialise intermediate results in the cluster's shared folder so they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from searchtide.sinks.folders import Folder, create_scratch_folder, get_shared_folder

Stage = Callable[[DataFrame], DataFrame]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` so that downstream steps can reuse them without recomputation."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark).path)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as Parquet. Iterative self-joins need this instead of `checkpoint`.

    A checkpoint inherits the size estimate of its plan. Self-joins square that estimate in every
    iteration until planning takes longer than execution, whereas Parquet files have an actual size.
    """
    return _stage_to_folder(create_scratch_folder(rows.sparkSession), rows)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `stage` whose files are cleaned up when the context exits."""
    with get_shared_folder(spark).working_subfolder() as folder:
        yield partial(_stage_to_folder, folder)


def _stage_to_folder(folder: Folder, rows: DataFrame) -> DataFrame:
    path = (folder / uuid.uuid4().hex).path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
