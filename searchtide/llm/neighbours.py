"""Approximate nearest neighbour search by inner product, using a sharded HNSW index.

Vectors are hash-partitioned into shards of bounded size, and the index is a table with one row of
flat arrays per shard. Queries are hash-partitioned into blocks. Each (shard, block) pair is
searched independently, and only the top-k rows per query are passed to the final merge.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    size,
    try_element_at,
)

from searchtide.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    to_matrix,
    explode_indices,
)
from searchtide.llm.frames import read_table
from searchtide.llm.small_world import NO_NODE, HnswGraph
from searchtide.operators.combine import top_per_group
from searchtide.operators.lineage import stage

INDEX_SCHEMA = (
    "dimensions int, shard int, vectors array<double>, ids array<long>, id_bounds array<long>,"
    " neighbours array<int>, layer_sizes array<long>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERIES_PER_BATCH = 256


def build_index(
    embeddings: DataFrame,
    shard_size: int = 10_000,
    num_links: int = 16,
    beam_width: int = 64,
) -> DataFrame:
    """Index `embeddings` (`vec_id`, `embedding`) as a table that can be saved and reloaded.

    Rows with a null id are dropped, as are vectors that are null, empty, all zeros, or contain a
    null or non-finite component. Identical vectors in a shard share a node. Each dimensionality is
    indexed separately; if an id has multiple vectors of the same dimensionality, the
    lexicographically smallest is used. Other columns are ignored.

    Args:
        embeddings: the vectors to index.
        shard_size: the approximate number of vectors indexed per task.
        num_links: the number of neighbours linked to a new node; its degree may grow to twice this.
        beam_width: the number of candidates considered when selecting those neighbours.
    """
    if not 2 <= num_links <= beam_width:
        raise ValueError(
            "There must be at least two links, and no fewer candidates than links"
        )
    vectors, shard_counts = _partition_embeddings(embeddings, shard_size, "shard")
    # Shards are small but CPU-intensive, so each gets its own task regardless of size in bytes.
    partitioned = vectors.repartitionById(
        max(shard_counts.values(), default=1), "shard"
    )
    return partitioned.groupBy("shard", "dimensions").applyInArrow(
        lambda rows: _index_shard(rows, num_links, beam_width), INDEX_SCHEMA
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    count: int = 20,
    beam_width: int = 192,
    exclude_own: bool = True,
    block_size: int = 20_000,
) -> DataFrame:
    """Find `count` approximate nearest neighbours for each of `queries` (`vec_id`, `embedding`).

    Returns `query_id`, a one-based `rank`, `vec_id` and `score`, the inner product of the original
    vectors in double precision. Ties are broken by ascending id. Queries are filtered as in
    `build_index` and compared only with vectors of the same dimensionality. The result is empty if
    the index or the query set is empty.

    Args:
        index: the result of `build_index`, written to a table, since it is read twice.
        queries: the query vectors.
        count: the number of neighbours to return; all candidates if there are fewer.
        beam_width: the number of candidate nodes kept per shard. Higher values improve recall.
        exclude_own: whether to exclude the indexed row with the same id as the query.
        block_size: the approximate number of queries per block. The index is replicated per block.
    """
    query_blocks, block_counts = _partition_embeddings(queries, block_size, "block")
    shard_counts = dict(index.groupBy("dimensions").agg(F.max("shard") + 1).collect())
    num_shards, num_blocks = (
        max(counts.values(), default=1) for counts in (shard_counts, block_counts)
    )
    num_tasks = min(
        num_shards * num_blocks,
        4 * index.sparkSession.sparkContext.defaultParallelism + num_shards,
    )

    def replicate_and_group(
        df: DataFrame, replica_column: str, counts: dict[int, int]
    ) -> GroupedData:
        replica_ids = explode(sequence(lit(0), _lookup_by_dimensions(counts) - 1))
        task_id = expr(f"int((bigint(block) * {num_shards} + shard) % {num_tasks})")
        replicated = df.withColumn(replica_column, replica_ids).withColumn(
            "task", task_id
        )
        partitioned = replicated.repartitionById(num_tasks, "task")
        return partitioned.groupBy("task", "dimensions", "shard", "block")

    candidates = (
        replicate_and_group(index, "block", block_counts)
        .cogroup(replicate_and_group(query_blocks, "shard", shard_counts))
        .applyInArrow(
            lambda shard, block: _search_shard(
                shard, block, count, beam_width, exclude_own
            ),
            "query_id long, vec_id long, score double",
        )
    )
    merged = top_per_group(
        candidates, ["query_id"], "score DESC, vec_id", count, "rank"
    )
    return merged.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours for each id divisible by 20, excluding self-matches."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return search_index(
        stage(build_index(embeddings)), embeddings.filter("vec_id % 20 = 0")
    )


def _partition_embeddings(
    embeddings: DataFrame, target_size: int, column: str
) -> tuple[DataFrame, dict[int, int]]:
    """Assign valid vectors to hash partitions of roughly `target_size` rows.

    Returns the vectors with their partition id in `column`, and the number of partitions per
    dimensionality.
    """
    vector_expr = "CAST(embedding AS array<double>) AS vector"
    valid_vectors = (
        embeddings.selectExpr("bigint(vec_id) AS vec_id", vector_expr)
        .filter("vec_id IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter("forall(vector, x -> abs(x) < double('inf'))")
        .withColumn("dimensions", size("vector"))
    )
    row_counts = valid_vectors.groupBy("dimensions").count().collect()
    partition_counts = {
        dimensions: -(-num_rows // target_size) for dimensions, num_rows in row_counts
    }
    return (
        valid_vectors.withColumn(
            column, pmod(F.hash("vec_id"), _lookup_by_dimensions(partition_counts))
        ),
        partition_counts,
    )


def _lookup_by_dimensions(mapping: dict[int, int]) -> Column:
    """Look up each row's `dimensions` in `mapping`, returning null for missing keys."""
    keys, values = (
        lit(list(items)).cast("array<int>") for items in (mapping, mapping.values())
    )
    return try_element_at(map_from_arrays(keys, values), col("dimensions"))


def _deduplicate_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct ids, the distinct vectors, and the vector index of each id."""
    ids = rows["vec_id"].to_numpy()
    vectors = to_matrix(rows["vector"], rows["dimensions"][0].as_py())
    vectors, vector_indices = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((vector_indices, ids))
    ids, first_indices = np.unique(ids[order], return_index=True)
    used_indices, vector_indices = np.unique(
        vector_indices[order[first_indices]], return_inverse=True
    )
    return ids, vectors[used_indices], vector_indices


def _index_shard(rows: pa.Table, num_links: int, beam_width: int) -> pa.Table:
    ids, vectors, vector_indices = _deduplicate_vectors(rows)
    permutation = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[permutation]
    nodes = np.argsort(permutation)[vector_indices]
    graph = HnswGraph.build(_scale_to_float32(vectors), num_links, beam_width)
    flat_arrays = {
        "vectors": vectors.ravel(),
        "ids": ids[np.argsort(nodes, kind="stable")],
        "id_bounds": lengths_to_offsets(np.bincount(nodes)),
        "neighbours": np.concatenate(graph.layers).ravel(),
        "layer_sizes": np.array([len(layer) for layer in graph.layers]),
    }
    keys = {name: rows[name][:1] for name in ("dimensions", "shard")}
    return pa.table(
        keys
        | {
            name: to_list_array(array, [0, len(array)])
            for name, array in flat_arrays.items()
        }
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, count: int, beam_width: int, exclude_own: bool
) -> pa.Table:
    """Search in single precision, rescore the candidates exactly, and return the top matches."""
    if not (len(shard) and len(block)):
        return _RESULT_SCHEMA.empty_table()
    vectors, ids, id_bounds, neighbours, layer_sizes = (
        pc.list_flatten(shard[name]).to_numpy()
        for name in ("vectors", "ids", "id_bounds", "neighbours", "layer_sizes")
    )
    vectors = vectors.reshape(layer_sizes[0], -1)
    layers = np.split(
        neighbours.reshape(layer_sizes.sum(), -1), np.cumsum(layer_sizes)[:-1]
    )
    graph = HnswGraph(_scale_to_float32(vectors), layers)
    query_ids, queries, vector_indices = _deduplicate_vectors(block)

    results = []
    for start in range(0, len(query_ids), _QUERIES_PER_BATCH):
        batch = queries[vector_indices[start : start + _QUERIES_PER_BATCH]]
        candidates = graph.search(
            _scale_to_float32(batch, axis=1), max(beam_width, count + 1)
        )
        query_indices, nodes = (
            np.nonzero(candidates != NO_NODE)[0],
            candidates[candidates != NO_NODE],
        )
        scores = sum(
            batch[query_indices, axis] * vectors[nodes, axis]
            for axis in range(batch.shape[1])
        )
        # Each node's ids are sorted, so only its first `count + 1` can appear in the top results.
        hits, id_offsets = explode_indices(
            np.minimum(np.diff(id_bounds)[nodes], count + 1)
        )
        columns = {
            "query_id": query_ids[start + query_indices[hits]],
            "vec_id": ids[id_bounds[nodes[hits]] + id_offsets],
            "score": scores[hits],
        }
        results.append(_top_k_per_query(pa.table(columns), count, exclude_own))
    return pa.concat_tables(results)


def _top_k_per_query(rows: pa.Table, count: int, exclude_own: bool) -> pa.Table:
    if exclude_own:
        rows = rows.filter(pc.not_equal(rows["query_id"], rows["vec_id"]))
    query_ids, ids, scores = (column.to_numpy() for column in rows.columns)
    _, ranks = explode_indices(np.unique(query_ids, return_counts=True)[1])
    return rows.take(np.lexsort((ids, -scores, query_ids))[ranks < count])


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Max-abs scale, globally or along `axis`, to avoid overflow in products. Preserves ranking."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)
