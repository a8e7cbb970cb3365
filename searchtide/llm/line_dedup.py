"""Deduplicate lines repeated across many documents, using line hashes and per-document bitmaps.

Lines are range-partitioned, then sorted by hash, document and position. Each task streams through
its partition, keeping a frequent line in its first document and dropping it from the rest. The
partition key includes the document id to avoid skew: a line that occurs in a third of the corpus is
spread over a third of the tasks.
"""

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, desc, expr, lit, size, when

from searchtide.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    split_batches,
    explode_indices,
)
from searchtide.llm.frames import pack, read_table, unpack
from searchtide.llm.words import WHITE_SPACE
from searchtide.operators.combine import aggregate
from searchtide.operators.lineage import stage, staging

_LINE_SCHEMA = "hash binary, position int"
_HASHED_LINES_SCHEMA = (
    f"doc_id long, text_hash long, n_lines long, lines array<struct<{_LINE_SCHEMA}>>"
)
_OUTCOMES_SCHEMA = f"doc_id long, text_hash long, {_LINE_SCHEMA}, settled boolean"
_DOCUMENT_KEY_EXPR = "struct(doc_id, text_hash) AS document"


def build_keep_bitmaps(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Build bitmaps marking which lines of `documents` (`doc_id`, `text`) to keep.

    Lines are normalised by trimming ASCII whitespace and lowercasing A-Z. If a normalised line has
    at least `min_chars` code points and occurs in at least `min_documents` documents, it is kept
    only in the document with the highest id, which retains all its occurrences.

    Returns one row per distinct id and text: `doc_id`, `text_hash`, `n_lines`, `n_dropped` and
    `keep`, a zlib-compressed bitmap with one bit per line, or null if no lines are dropped. A null
    or empty text counts as one empty line. Rows with the same id count as one document. Rows with a
    null id keep all lines and do not count towards `min_documents`. Other columns are ignored.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    with staging(documents.sparkSession) as materialise:
        hashed_docs = materialise(_hash_lines(documents, min_chars))
        lines = hashed_docs.dropna(subset="doc_id").selectExpr(
            "doc_id", "text_hash", "inline(lines)"
        )
        partitioned_lines = lines.repartitionByRange("hash", desc("doc_id"))
        sorted_lines = partitioned_lines.sortWithinPartitions(
            "hash", desc("doc_id"), "position"
        )
        outcomes = materialise(
            sorted_lines.mapInArrow(
                lambda batches: _scan_sorted_partition(batches, min_documents),
                _OUTCOMES_SCHEMA,
            )
        )

        dropped = _resolve_dropped_lines(outcomes, min_documents)
        line_counts = hashed_docs.selectExpr(_DOCUMENT_KEY_EXPR, "n_lines")
        dropped_by_doc = aggregate(
            line_counts.unionByName(dropped, allowMissingColumns=True),
            ["document"],
            {"n_lines": "max(n_lines)", "dropped": "collect_set(position)"},
        )
        bitmap = arrow_udf(_pack_bitmaps, "binary")("n_lines", "dropped").alias("keep")
        n_dropped = size("dropped").cast("long").alias("n_dropped")
        return stage(dropped_by_doc.select("document.*", "n_lines", n_dropped, bitmap))


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the dropped lines from each row's `text`, and add `n_lines` and `n_dropped`.

    Null text becomes an empty string. Existing columns with these names are overwritten, and all
    other columns pass through.
    """
    join_key = expr(
        "struct(CAST(doc_id AS long) AS doc_id, xxhash64(text) AS text_hash)"
    )
    keyed_bitmaps = bitmaps.selectExpr(
        _DOCUMENT_KEY_EXPR, "n_lines", "n_dropped", "keep"
    )
    joined = pack(documents, document=join_key).join(keyed_bitmaps, "document", "left")
    # Avoid sending texts with no dropped lines to the Python UDF.
    text_to_filter = when(col("keep").isNotNull(), col("row.text"))
    filtered_text = arrow_udf(_filter_lines, "string")(text_to_filter, "keep")
    joined = joined.withColumn("text", coalesce(filtered_text, "row.text", lit("")))
    return unpack(joined, "text", "n_lines", "n_dropped")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and the SHA-256 of its cleaned text."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    cleaned = apply_bitmaps(documents, build_keep_bitmaps(documents))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Compute each row's line count and 128-bit hashes of normalised lines meeting `min_chars`."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lines = pc.split_pattern(pc.ascii_lower(batch["text"].fill_null("")), "\n")
            line_counts = lines.value_lengths().to_numpy().astype(np.int64)
            normalised_lines = pc.ascii_trim(lines.flatten(), WHITE_SPACE.decode())
            eligible_indices = np.flatnonzero(
                pc.utf8_length(normalised_lines).to_numpy() >= min_chars
            )
            line_bytes = (
                normalised_lines.take(eligible_indices)
                .cast(pa.large_binary())
                .to_pylist()
            )
            doc_indices, positions = explode_indices(line_counts)
            fields = {
                "hash": pa.array(map(xxhash.xxh3_128_digest, line_bytes), pa.binary()),
                "position": pa.array(positions[eligible_indices], pa.int32()),
            }
            offsets = lengths_to_offsets(
                np.bincount(doc_indices[eligible_indices], minlength=len(batch))
            )
            hashed_lines = to_list_array(
                pa.record_batch(fields).to_struct_array(), offsets
            )
            metadata = batch.drop_columns("text").append_column(
                "n_lines", pa.array(line_counts)
            )
            yield metadata.append_column("lines", hashed_lines)

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    return texts.mapInArrow(hash_batches, _HASHED_LINES_SCHEMA)


def _scan_sorted_partition(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Scan a sorted partition once and yield the lines to drop, marked as `settled`.

    The first and last hash may span adjacent partitions, so their first `min_documents` documents
    are yielded with `settled` false. Lines in later documents are dropped regardless of what other
    partitions contain.
    """

    def add_settled_flag(rows: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
        return rows.append_column("settled", pa.repeat(settled, len(rows)))

    carryover = first_hash = None
    for batch in filter(len, batches):
        rows = batch if carryover is None else pa.concat_batches([carryover, batch])
        first_hash = rows["hash"][0] if carryover is None else first_hash
        is_new_hash = _mark_run_starts(rows["hash"])
        run_ids = np.cumsum(is_new_hash) - 1
        cumulative_docs = np.cumsum(is_new_hash | _mark_run_starts(rows["doc_id"]))
        doc_ranks = cumulative_docs - cumulative_docs[is_new_hash][run_ids] + 1
        doc_frequencies = np.maximum.reduceat(doc_ranks, np.flatnonzero(is_new_hash))[
            run_ids
        ]

        in_first_docs = doc_ranks <= min_documents
        at_end = in_first_docs & (run_ids == run_ids[-1])
        at_start = (
            in_first_docs & ~at_end & (run_ids == 0) & (rows["hash"][0] == first_hash)
        )
        is_duplicate = (doc_ranks > 1) & (doc_frequencies >= min_documents)
        yield add_settled_flag(rows.filter(is_duplicate & ~at_end & ~at_start), True)
        yield add_settled_flag(rows.filter(at_start), False)
        carryover = rows.filter(at_end)
    if carryover is not None:
        yield add_settled_flag(carryover, False)


def _resolve_dropped_lines(outcomes: DataFrame, min_documents: int) -> DataFrame:
    """Resolve the few lines at partition boundaries and union their drops with the settled ones."""
    boundary_duplicates = (
        outcomes.filter("NOT settled")
        .selectExpr(
            "*", "dense_rank() OVER (PARTITION BY hash ORDER BY doc_id DESC) AS place"
        )
        .selectExpr("*", "max(place) OVER (PARTITION BY hash) AS holders")
        .filter(f"place > 1 AND holders >= {min_documents}")
    )
    dropped = outcomes.filter("settled").union(
        boundary_duplicates.select(*outcomes.columns)
    )
    return dropped.selectExpr(_DOCUMENT_KEY_EXPR, "position")


def _mark_run_starts(values: pa.Array) -> np.ndarray:
    differs_from_previous = pc.not_equal(values[1:], values[:-1]).to_numpy(
        zero_copy_only=False
    )
    return np.concatenate([[True], differs_from_previous])


def _pack_bitmaps(line_counts: pa.Array, dropped: pa.Array) -> pa.Array:
    def encode_bitmap(n_lines: int, positions: np.ndarray) -> bytes:
        bits = np.ones(n_lines, bool)
        bits[positions] = False
        return zlib.compress(np.packbits(bits))

    pairs = zip(line_counts.tolist(), dropped.to_numpy(zero_copy_only=False))
    return pa.array(
        [
            encode_bitmap(n, positions) if len(positions) else None
            for n, positions in pairs
        ],
        pa.binary(),
    )


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def filter_text(text: str, bitmap: bytes) -> str:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        return "\n".join(compress(text.split("\n"), bits))

    pairs = zip(texts.to_pylist(), bitmaps.to_pylist())
    return pa.array(
        [text and filter_text(text, bitmap) for text, bitmap in pairs], pa.string()
    )
