"""Tests line deduplication against an in-memory reference across partition and batch boundaries."""

import zlib
from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from searchtide.llm.line_dedup import (
    apply_bitmaps,
    deduplicated_lines,
    build_keep_bitmaps,
)
from tests.llm import plain
from tests.support import settings

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def assert_deduplicated(documents, min_chars, min_documents):
    deduplicated = apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_chars, min_documents)
    )
    rows = [row[:2] for row in documents.collect()]
    actual = deduplicated.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert Counter(actual) == Counter(
        plain.remove_duplicate_lines(rows, min_chars, min_documents)
    )
    return deduplicated


@pytest.mark.parametrize("min_documents", [1, 5])
def test_deduplicates_across_partitions_and_batches(spark, min_documents):
    rng = Random(min_documents)
    lines = ["hot line"] * 80 + [f"line {number}" for number in range(120)]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(150)]
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        assert_deduplicated(plain.table(spark, rows), 7, min_documents)


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "\n",
        "🌮🌮🌮",
        "🌮🌮🌮",
        "ÉÉÉÉ",
        "éééé",
        " \tSAME\r\n\xa0same",
        "same\n",
    ]
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        (7, "same\nother"),
        (None, "same"),
        (5, "ÉÉÉÉ"),
    ]
    rows += [(-1, "same\n" * 100_000 + "end"), (-2, "same")]
    deduplicated = assert_deduplicated(
        plain.table(spark, rows, clashing=["keep", "n_lines"]), 4, 2
    )
    assert deduplicated.columns == [
        "doc_id",
        "odd.name",
        "keep",
        "text",
        "n_lines",
        "n_dropped",
    ]


def test_bitmaps_have_one_bit_per_line(spark):
    documents = plain.table(spark, [(1, "a\nshared\nb"), (2, "shared\nshared")])
    first, second = sorted(build_keep_bitmaps(documents, 1, 2).collect())
    assert (zlib.decompress(first.keep), second.keep) == (bytes([0b10100000]), None)


def test_sample_corpus_matches_reference(spark, sample_dir, sample_rows):
    deduplicated = plain.remove_duplicate_lines(
        sample_rows("documents", "doc_id", "text"), 40, 5
    )
    expected = [
        (n, *counts, sha256(text.encode()).hexdigest())
        for n, text, *counts in deduplicated
    ]
    assert sorted(deduplicated_lines(spark, sample_dir).collect()) == sorted(expected)
    assert any(row[2] for row in expected)


def test_handles_empty_input(spark):
    assert_deduplicated(plain.table(spark, []), 40, 5)
