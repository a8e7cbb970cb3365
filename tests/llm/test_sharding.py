"""Tests that shards are balanced, slots are contiguous and only oversized groups are split."""

import zlib
from collections import Counter, defaultdict
from random import Random

from pyspark.sql.functions import desc, spark_partition_id

from searchtide.llm.sharding import (
    assign_shards,
    document_shards,
    storage_order_key,
    write_shards,
)
from tests.llm import plain


def assert_shards_balanced_and_contiguous(rows, num_shards):
    """Assert balanced shard sizes and contiguous slots, and return the size tolerance used."""
    mean_shard_size = sum(row.size for row in rows) / num_shards
    tolerance = max(0.02 * mean_shard_size, *(row.size for row in rows))
    assert {row.shard for row in rows} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - mean_shard_size) <= tolerance
    return tolerance


def test_shards_sample_corpus(spark, sample_dir, sample_rows):
    actual = document_shards(spark, sample_dir).collect()
    assert_shards_balanced_and_contiguous(actual, 16)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)


def test_splits_only_oversized_groups(spark):
    rng = Random(0)
    texts = [plain.prose(rng, int(rng.paretovariate(2) * 3)) for _ in range(1500)]
    texts = [
        *rng.choices(texts, k=4000),
        *["a third of all rows"] * 4000,
        *[None] * 4000,
    ]
    records = plain.table(spark, enumerate(texts))
    actual = (
        assign_shards(records, 7).withColumn("task", spark_partition_id()).collect()
    )
    tolerance = assert_shards_balanced_and_contiguous(actual, 7)
    assert actual == sorted(actual, key=lambda row: (row.shard, row.slot))
    assert max(Counter(row.task for row in actual).values()) < len(texts) / 2

    shards_by_text = defaultdict(set)
    group_sizes = Counter()
    for row in actual:
        shards_by_text[row.text].add(row.shard)
        group_sizes[row.text] += row.size
    assert all(
        len(shards_by_text[text]) == 1
        for text in shards_by_text
        if group_sizes[text] <= tolerance
    )
    assert len(shards_by_text["a third of all rows"]) > 1
    reordered = assign_shards(records.orderBy(desc("doc_id")).repartition(5), 7)
    assert reordered.collect() == [row[:-1] for row in actual]


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "x" * 2_000_000),
        (4, "twice"),
        (4, "twice"),
    ]
    records = plain.table(spark, rows, clashing=["major", "range", "slot"])
    write_shards(assign_shards(records), str(tmp_path / "shards"))
    actual = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert sorted(row.size for row in actual) == [1, 1, 3, 6, 6, 2_000_001]
    assert {(row.major, row["odd.name"]) for row in actual} == {("extra", "extra")}
    assert_shards_balanced_and_contiguous(actual, 16)


def test_storage_order_key_preserves_table_order_across_shards(spark, tmp_path):
    texts = spark.range(0, 900, 1, 12).selectExpr(
        "id AS doc_id", "repeat('x', int(id)) AS text"
    )
    assert storage_order_key(texts) is None
    texts.write.option("maxRecordsPerFile", 40).parquet(str(tmp_path / "sorted"))
    records = spark.read.parquet(str(tmp_path / "sorted"))
    actual = assign_shards(records, 5, key=storage_order_key(records)).collect()
    assert_shards_balanced_and_contiguous(actual, 5)
    sorted_rows = sorted(actual, key=lambda row: (row.shard, row.slot))
    assert [row.doc_id for row in sorted_rows] == list(range(900))


def test_handles_empty_input_and_single_shard(spark):
    assert assign_shards(plain.table(spark, [])).collect() == []
    assert_shards_balanced_and_contiguous(
        assign_shards(plain.table(spark, enumerate("abc")), 1).collect(), 1
    )
