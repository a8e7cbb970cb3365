"""Replay historical data through a streaming job to test it or compare it with a batch job."""

import math

from pyspark.sql import DataFrame, SparkSession

from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sinks.folders import Folder
from searchtide.sinks.target import Target
from searchtide.sources.tables import Sources
from searchtide.streaming.job import StreamJob

# The first micro-batch triggers immediately, so with this interval exactly one runs.
_SINGLE_BATCH_TRIGGER_INTERVAL = "100000 days"


def replay(
    job: StreamJob,
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    num_batches: int = 3,
    restart: bool = False,
) -> DataFrame:
    """Stream source tables through a job in about `num_batches` batches and return its output.

    File streams read whole files, so a table with fewer files than batches is first copied into
    more files. With `restart`, the job is stopped after its first batch and then resumed.
    """
    sources = Sources.from_folder(spark, data_dir)
    target = Target.at(spark, None)
    staging_dir = target.folder / "_copies"
    for name in job.streamed:
        source_dir = data_dir
        num_files = len(sources[name].inputFiles())
        if num_files < num_batches:
            source_dir = staging_dir.path
            num_files = _split_into_files(
                sources[name], staging_dir / f"{name}.parquet", num_batches
            )
        sources = sources.streaming(
            [name], source_dir, batch_files=max(num_files // num_batches, 1)
        )

    if restart:
        first_run = job.start(
            sources, target, rules, every=_SINGLE_BATCH_TRIGGER_INTERVAL
        )
        while first_run.lastProgress is None and not first_run.awaitTermination(0.05):
            continue
        first_run.stop()
    job.start(sources, target, rules).awaitTermination()
    return job.read(target)


def _split_into_files(df: DataFrame, folder: Folder, num_files: int) -> int:
    """Write `df` to about `num_files` files that stream in order and return the actual count."""
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
        folder.path
    )
    file_names = [name for name in folder.names() if name.endswith(".parquet")]
    folder.date_in_order(file_names)
    return len(file_names)
