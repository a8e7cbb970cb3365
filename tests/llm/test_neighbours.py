"""Tests HNSW search against brute force: recall on large inputs, exact results on small ones."""

import numpy as np
import pytest

from searchtide.llm.neighbours import build_index, nearest_embeddings, search_index
from searchtide.llm.small_world import NO_NODE, HnswGraph
from searchtide.operators.lineage import stage
from tests.llm import plain

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def find_neighbours_brute_force(rows, query_ids, k):
    vectors = {vec_id: np.float32(vector).tolist() for vec_id, vector in rows}
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = [
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("shape", ["unit", "uneven norms", "tight clusters"])
def test_graph_recall(shape):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((2500, 48))
    if shape == "tight clusters":
        vectors[::2] = vectors[rng.integers(0, 3, 1250)] + 0.02 * vectors[::2]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven norms":
        vectors *= rng.lognormal(0, 0.7, (2500, 1))
    graph = HnswGraph.build(vectors.astype(np.float32), links=16, beam=64)
    assert [layer.shape for layer in graph.layers] == [(2500, 33), (156, 33), (9, 33)]
    exact_neighbours = np.argsort(-vectors[:100] @ vectors.T)[:, :20]
    actual = graph.search(graph.vectors[:100], beam=96)
    assert (
        np.mean(
            [
                np.isin(expected, nodes)
                for expected, nodes in zip(exact_neighbours, actual)
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize("size", [1, 2, 17, 90])
def test_beam_wider_than_graph_returns_every_node_once(size):
    vectors = np.random.default_rng(size).lognormal(0, 3, (size, 2)).astype(np.float32)
    for nodes in HnswGraph.build(vectors, links=2, beam=4).search(-vectors, beam=100):
        assert sorted(nodes[nodes != NO_NODE]) == list(range(size))


def test_sample_embeddings_recall(spark, sample_dir, sample_rows):
    rows = sample_rows("embeddings", "vec_id", "embedding")
    expected = set(
        find_neighbours_brute_force(
            rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
        )
    )
    actual = nearest_embeddings(spark, sample_dir).collect()
    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= 0.95 * len(expected)


def test_handles_ties_and_edge_case_vectors_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    rows = [
        (n, [1.0, 2.0, 0.0] if n % 3 else rng.normal(size=3).tolist())
        for n in range(90)
    ]
    rows += [(90, [3e38, -3e38, 1.0]), (91, [1.0, 1.0]), (92, [-1.0, 0.5]), (93, [7.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [1.0, np.nan, 1.0],
        [np.inf, 1.0, 1.0],
    ]
    edge_case_rows = [
        *rows[:5],
        *enumerate(invalid_vectors, 100),
        (None, [9.0, 9.0, 9.0]),
    ]
    embeddings = plain.table(
        spark, rows + edge_case_rows, EMBEDDINGS_SCHEMA, ["shard", "vector", "score"]
    )
    index = stage(build_index(embeddings, shard_size=30))
    assert index.filter("dimensions = 3").count() == 4
    actual = search_index(index, embeddings, count=7, block_size=50)
    assert sorted(actual.collect()) == list(
        find_neighbours_brute_force(rows, range(94), 7)
    )


def test_handles_empty_shards_and_blocks(spark):
    rows = [(n, [float(n), 1.0]) for n in range(6)]
    embeddings = plain.table(spark, rows, EMBEDDINGS_SCHEMA)
    actual = search_index(
        stage(build_index(embeddings, shard_size=1)), embeddings, block_size=1
    )
    assert sorted(actual.collect()) == list(
        find_neighbours_brute_force(rows, range(6), 20)
    )


def test_handles_empty_index_or_queries(spark):
    empty_df = plain.table(spark, [], EMBEDDINGS_SCHEMA)
    single_row_df = plain.table(spark, [(1, [1.0])], EMBEDDINGS_SCHEMA)
    assert search_index(build_index(empty_df), single_row_df).collect() == []
    assert search_index(build_index(single_row_df), empty_df).collect() == []
    assert search_index(
        build_index(single_row_df), single_row_df, exclude_own=False
    ).collect() == [(1, 1, 1, 1.0)]
