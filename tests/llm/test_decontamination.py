"""Test that decontamination flags the same words as a brute-force sliding-window reference."""

import hashlib
from random import Random

import pytest

from searchtide.llm import bloom
from searchtide.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
)
from tests.llm import plain

ITEMS_SCHEMA = "item_id long, text string"


def unpack_contamination_result(row):
    positions = {position for start, end in row.spans for position in range(start, end)}
    assert len(positions) == sum(end - start for start, end in row.spans)
    return row.n_words, positions, row.item_ids


@pytest.mark.parametrize(
    ("window_words", "filter_blocks"), [(5, 1), (None, bloom.MAX_BLOCKS)]
)
def test_finds_dense_matches_regardless_of_bloom_filter_saturation(
    spark, no_broadcast, monkeypatch, window_words, filter_blocks
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", filter_blocks)
    rng = Random(0)
    items = [(n, plain.prose(rng, 3 + n % 7, 4)) for n in range(25)]
    items += [(30, "w4"), (31, "w0 w5")]
    rows = [(n, plain.prose(rng, rng.randrange(60), 4 + n % 3)) for n in range(120)]
    benchmark = plain.table(spark, items, ITEMS_SCHEMA)
    actual = find_contamination(plain.table(spark, rows), benchmark, window_words)
    expected = {
        doc_id: plain.measure_contamination(text, items, window_words)
        for doc_id, text in rows
    }
    assert {
        row.doc_id: unpack_contamination_result(row) for row in actual.collect()
    } == expected


def test_sample_corpus_matches_reference(spark, sample_dir, sample_rows):
    items = sample_rows("benchmark", "item_id", "text")
    expected = []
    for doc_id, text in sample_rows("documents", "doc_id", "text"):
        word_count, positions, item_ids = plain.measure_contamination(text, items, 10)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (doc_id, word_count, len(positions), len(item_ids), digest, bool(positions))
        )
    assert sorted(benchmark_contamination(spark, sample_dir).collect()) == sorted(
        expected
    )
    assert any(row[-1] for row in expected)


def test_handles_null_duplicate_and_non_ascii_rows(spark):
    items = [
        (1, "Où est-ce"),
        (1, "Où est-ce"),
        (2, None),
        (3, "?!"),
        (None, "nameless"),
    ]
    long_text = "filler " * 200_000 + "où, EST_ce"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "OÙ est ce"),
        (5, "où est"),
        (None, "a nameless"),
    ]
    duplicates = [rows[1], rows[2], (4, "nameless")]
    documents = plain.table(spark, rows + duplicates, clashing=["document"])
    benchmark = plain.table(spark, items, ITEMS_SCHEMA, ["words", "doc_id"])
    results = find_contamination(documents, benchmark).collect()
    actual = [(row.doc_id, *unpack_contamination_result(row)) for row in results]
    expected = [
        (row[0], *plain.measure_contamination(row[1], items, 10))
        for row in documents.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    clean_documents = drop_contaminated(documents, benchmark)
    assert clean_documents.columns == documents.columns
    assert sorted(row[:2] for row in clean_documents.collect()) == [
        *rows[:2],
        rows[1],
        *rows[3:5],
    ]


def test_fully_contaminated_long_text_yields_single_span(spark):
    benchmark = plain.table(spark, [(1, "la " * 12)], ITEMS_SCHEMA)
    actual = find_contamination(plain.table(spark, [(1, "la " * 150_000)]), benchmark)
    assert actual.first().spans == [(0, 150_000)]


def test_lower_containment_threshold_tolerates_one_changed_word(spark):
    item = "a b c d e f g h i j k l"
    rows = [
        (1, f"x {item.replace('f', 'F2')} x"),
        (2, item.replace("f g", "F2 G2")),
        (3, item[2:]),
    ]
    benchmark = plain.table(spark, [(7, item)], ITEMS_SCHEMA)
    actual = find_contamination(
        plain.table(spark, rows), benchmark, None, containment=0.7
    )
    assert {row.doc_id: row.spans for row in actual.collect()} == {
        1: [(1, 13)],
        2: [],
        3: [],
    }


def test_handles_empty_corpus_or_benchmark(spark):
    documents = plain.table(spark, [(1, "a b")])
    benchmark = plain.table(spark, [(1, "a")], ITEMS_SCHEMA)
    assert find_contamination(documents.limit(0), benchmark).collect() == []
    assert unpack_contamination_result(
        find_contamination(documents, benchmark.limit(0)).first()
    ) == (2, set(), [])


def test_chunking_long_item_preserves_all_windows(spark):
    words = [f"w{i}" for i in range(110_000)]
    starts = [0, *range(104_850, 104_865), len(words) - 10]
    documents = plain.table(
        spark, [(start, " ".join(words[start : start + 10])) for start in starts]
    )
    items = [("blank", ""), ("long", " ".join(words))]
    actual = find_contamination(
        documents, plain.table(spark, items, "item_id string, text string")
    )
    expected = [(start, [(0, 10)], ["long"]) for start in starts]
    assert sorted(actual.select("doc_id", "spans", "item_ids").collect()) == expected
