"""Tests that the Jaccard similarity join finds the same clusters as a brute-force comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from searchtide.llm import jaccard
from searchtide.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_classes,
    find_similar_pairs,
    cluster_similar_documents,
)
from tests.llm import plain
from tests.support import assert_same_records


def generate_near_duplicates(rng, count):
    """Generate (doc_id, text) rows by mutating earlier texts, so many pairs lie near any threshold."""
    texts = [plain.prose(rng, length, 40).split() for length in (1, 3, 8, 20, 40, 90)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = plain.prose(rng, 1, 60).split()
        texts.append(words[: len(words) - rng.randrange(2)])
    return list(zip(rng.sample(range(-count, count), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "threshold", "matches"), [(4, 0.85, 8), (1, 0.9, 3), (3, 0.6, 1)]
)
def test_clusters_match_brute_force(spark, no_broadcast, width, threshold, matches):
    rows = generate_near_duplicates(Random(width), 300)
    actual = cluster_similar_documents(
        plain.table(spark, rows), width, threshold, matches
    )
    assert sorted(actual.collect()) == plain.find_similarity_clusters(
        rows, width, threshold
    )


@pytest.mark.parametrize(("width", "threshold"), [(2, 0.75), (1, 0.25)])
def test_pairs_and_memberships_match_brute_force(spark, width, threshold):
    rows = generate_near_duplicates(Random(7), 300)
    shingles = {
        doc_id: frozenset(plain.make_ngrams(plain.words(text), width))
        for doc_id, text in rows
    }
    canonical_ids = {
        shingles[doc_id]: doc_id
        for doc_id in sorted(shingles, reverse=True)
        if shingles[doc_id]
    }
    pairs = combinations(sorted(canonical_ids.values()), 2)
    scored_pairs = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in pairs
    ]
    similar_pairs, memberships = find_similar_pairs(
        plain.table(spark, rows), width, threshold
    )
    assert sorted(similar_pairs.collect()) == [
        pair for pair in scored_pairs if pair[2] >= threshold
    ]
    assert dict(memberships.collect()) == {
        n: canonical_ids.get(shingles[n], n) for n in shingles
    }


def test_sample_corpus_matches_reference(spark, sample_dir, sample_rows):
    expected = plain.find_similarity_clusters(
        sample_rows("documents", "doc_id", "text"), 4, 0.85
    )
    assert sorted(near_duplicate_classes(spark, sample_dir).collect()) == expected


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    long_text = plain.prose(Random(0), 150_000)
    numbered_words = [f"n{number}" for number in range(23)]
    texts = [
        None,
        None,
        "",
        " \t",
        "Two  WORDS",
        "two\nwords",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    texts += [
        " ".join(numbered_words),
        " ".join(numbered_words[:20]),
        " ".join(numbered_words[4:]),
    ]
    rows = list(enumerate(texts))
    documents = plain.table(
        spark, [*rows, rows[4], (None, "é")], clashing=["size", "shingle"]
    )
    actual = sorted(cluster_similar_documents(documents, 4, 0.85).collect())
    assert actual == plain.find_similarity_clusters(rows, 4, 0.85)
    assert [row.component_id for row in actual] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        8,
        10,
        10,
        12,
    ]


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng, candidate_counts = Random(1), []
    base_words = plain.prose(rng, 200).split()
    edit_positions = [rng.randrange(200) for _ in range(600)]
    rows = [
        (n, " ".join([*base_words[:pos], f"edit{n}", *base_words[pos + 1 :]]))
        for n, pos in enumerate(edit_positions)
    ]
    original_verify = jaccard._SimilarityJoin._verified

    def count_and_verify(join, pairs, texts):
        candidate_counts.append(pairs.count())
        return original_verify(join, pairs, texts)

    monkeypatch.setattr(jaccard._SimilarityJoin, "_verified", count_and_verify)
    deduplicated = drop_near_duplicates(
        plain.table(spark, rows + rows[:1], clashing=["component_id"])
    )
    expected = {
        "doc_id": 0,
        "text": rows[0][1],
        "odd.name": "extra",
        "component_id": "extra",
    }
    assert_same_records([row.asDict() for row in deduplicated.collect()], [expected])
    assert sum(candidate_counts) <= 3 * len(rows)


def test_duplicate_doc_ids_keep_the_compared_text(spark):
    texts = plain.table(spark, enumerate(["one", "two", "three"])).orderBy(
        xxhash64("text")
    )
    shared_text, first_text, second_text = (row.text for row in texts.collect())
    rows = [
        (0, shared_text),
        (1, shared_text),
        (1, first_text),
        (2, second_text),
        (2, shared_text),
    ]
    deduplicated = drop_near_duplicates(plain.table(spark, rows)).select(
        "doc_id", "text"
    )
    assert sorted(deduplicated.collect()) == [
        (0, shared_text),
        (1, first_text),
        (2, second_text),
    ]


def test_extends_prefixes_only_while_cost_decreases():
    join_row_counts = np.array([[0, 0, 1, 2], [9, 10, 11, 12], [9, 10, 9000, 18000]])
    assert jaccard.choose_match_count(join_row_counts, np.full(3, 100)).tolist() == [
        1,
        3,
        2,
    ]


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert cluster_similar_documents(plain.table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        cluster_similar_documents(plain.table(spark, []), threshold=0)
