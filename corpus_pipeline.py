"""Corpus pipeline: filter, deduplicate, decontaminate, mix and shard raw documents for training.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. All stages except the last preserve the input columns, regardless
of their names. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from searchtide.llm.decontamination import drop_contaminated
from searchtide.llm.frames import read_table
from searchtide.llm.jaccard import drop_near_duplicates
from searchtide.llm.mixing import Curriculum, build_ramped_schedules
from searchtide.llm.quality import drop_low_quality, is_held_out
from searchtide.llm.sharding import assign_shards, storage_order_key
from searchtide.operators.lineage import stage, staging


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the non-held-out labels.

    Null text is scored as empty text, duplicate rows get the same result, and a score of exactly
    0.5 passes. If there are no labels, all documents are kept.
    """
    return drop_low_quality(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles).

    Texts without words match nothing and are kept. Only one row is kept per id, and rows with a
    null id are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a 10-gram of a benchmark item, or an entire shorter item.

    Texts without words are kept, as are all documents if the benchmark is empty. Each row is
    evaluated on its own text, regardless of its id.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to mean weights of 5, 2 and 1, in training order.

    Texts without words are dropped. Null is treated as its own source, duplicate rows count as
    separate documents, and ties in position are broken by id.
    """
    return Curriculum(docs, build_ramped_schedules(docs)).training_order(annotate=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the training order into 16 byte-balanced shards, adding `size`, `shard` and `slot`.

    Every row gets a slot, including duplicates and null texts. The added columns overwrite existing
    columns of the same name. Rows that were not read from files are ordered by text hash.
    """
    return assign_shards(docs, shards=16, key=storage_order_key(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with staging(spark) as materialize:
        for stage_fn in upstream_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return stage(final_stage(spark, docs, sf_dir))
