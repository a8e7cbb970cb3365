"""Detect benchmark contamination in a corpus using a set similarity join with prefix filtering.

Benchmark items are split into sliding windows, each represented as a set of (shingle, offset)
pairs. A passage that matches o of a window's m shingles must match at least one of any m - o + 1
of them, so only the m - o + 1 least frequent shingles are joined with the corpus. Candidates that
pass the length and position filters are then verified by comparing the actual words.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    expr,
    least,
    lit,
    posexplode,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searchtide.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    split_batches,
    explode_indices,
)
from searchtide.llm.bloom import build_bloom_filter, probe_bloom_filter
from searchtide.llm.frames import pack, read_table, unpack
from searchtide.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from searchtide.operators.combine import aggregate
from searchtide.operators.lineage import Stage, stage, staging

_PROBE_SCHEMA = "shingle long, position int, context_start int, context array<string>"
_WORDS_PER_BATCH = 1 << 20
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = 10,
    containment: float = 1.0,
    shingle_words: int = 3,
) -> DataFrame:
    """Find windows of `benchmark` (`item_id`, `text`) in `documents` (`doc_id`, `text`).

    Returns one row per document row: `doc_id`, `text_hash`, `n_words`, `spans` (zero-based,
    end-exclusive ranges of matched words, merged if overlapping or adjacent) and sorted `item_ids`.
    Text is tokenized on non-alphanumeric ASCII characters, and A-Z is lowercased.

    Null and empty texts have no words and never match. Duplicate documents and documents with a
    null id each get their own result row. Duplicate items count once; an item with a null id
    contributes to `spans` but not to `item_ids`. Other columns are ignored. Only a Bloom filter of
    bounded size is broadcast, not either table.

    Args:
        documents: the corpus to check.
        benchmark: the benchmark items to search for.
        window_words: window size in words. A shorter item forms a single window, as does every
            item if this is None.
        containment: minimum fraction of a window's shingles that a passage of equal length must
            match at the same offsets. 1 requires an exact match; lower values allow substitutions.
        shingle_words: shingle size in words. A shorter window forms a single shingle.
    """
    if not 0 < containment <= 1 or min({shingle_words, window_words} - {None}) < 1:
        raise ValueError(
            "Containment must be in (0, 1], and windows and shingles at least a word"
        )
    texts = documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    with staging(documents.sparkSession) as materialize:
        item_windows = materialize(_build_item_windows(benchmark, window_words))
        windows = materialize(
            _deduplicate_windows(item_windows, containment, shingle_words)
        )
        # Shingle width -> maximum number of words a window can extend on either side of a shingle.
        context_sizes = dict(
            windows.groupBy("width").agg(expr("max(size(words) - width)")).collect()
        )
        prefix_index = materialize(
            _build_prefix_index(windows, texts, list(context_sizes), materialize)
        )
        probes = materialize(
            _build_probes(
                texts, build_bloom_filter(prefix_index, "shingle"), context_sizes
            )
        )
        matches = materialize(_find_matches(probes, prefix_index))

        ranges = aggregate(
            matches, ["document"], {"ranges": "collect_set(struct(start, end))"}
        )
        spans = ranges.select("document", _merge_ranges("ranges").alias("spans"))
        item_matches = matches.join(
            item_windows.select("window_id", "item_id"), "window_id"
        )
        items = aggregate(
            item_matches, ["document"], {"item_ids": "sort_array(collect_set(item_id))"}
        )
        word_counts = probes.where("shingle IS NULL").select("document", "n_words")
        results = word_counts.join(spans.join(items, "document"), "document", "left")
        return stage(
            results.selectExpr(
                "document.*",
                "n_words",
                "coalesce(spans, array()) AS spans",
                "coalesce(item_ids, array()) AS item_ids",
            )
        )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Drop documents flagged by `find_contamination`, preserving all input columns."""
    results = find_contamination(documents, benchmark, window_words, containment)
    contaminated = results.where("size(spans) > 0").selectExpr(
        "struct(doc_id, text_hash) AS document"
    )
    keyed_docs = pack(
        documents, document=expr("struct(doc_id, xxhash64(text) AS text_hash)")
    )
    return unpack(keyed_docs.join(contaminated, "document", "left_anti"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: words covered and items matched."""
    results = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return results.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (hit, span) -> hit + span.end - span.start) AS n_hit",
        "CAST(size(item_ids) AS long) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def _build_item_windows(benchmark: DataFrame, window_words: int | None) -> DataFrame:
    """Return `item_id`, `window_id` and `words` for each sliding window of each benchmark item."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"], NOT_ALPHANUMERIC)
            for text_indices, word_lists in _iter_window_batches(words, window_words):
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(text_indices),
                        "words": word_lists,
                    }
                )

    items = benchmark.select("item_id", "text")
    windows = items.mapInArrow(
        generate_windows,
        f"item_id {dict(items.dtypes)['item_id']}, words array<string>",
    )
    return windows.withColumn("window_id", expr("unhex(md5(array_join(words, ' ')))"))


def _iter_window_batches(
    words: TokenizedTexts, window_words: int | None
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the text index and words of each window, in batches of bounded size."""
    lengths = np.minimum(words.counts, window_words or words.counts)
    text_indices, starts = explode_indices(
        np.where(lengths > 0, words.counts - lengths + 1, 0)
    )
    batch_size = max(_WORDS_PER_BATCH // (window_words or 1), 1)
    for i in range(0, len(text_indices), batch_size):
        indices = text_indices[i : i + batch_size]
        yield indices, _extract_passages(
            words, indices, starts[i : i + batch_size], lengths[indices]
        )


def _extract_passages(
    words: TokenizedTexts,
    text_indices: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.Array:
    """Extract the list of words for each (text index, start, length) triple."""
    passage_indices, offsets = explode_indices(lengths)
    strings = words.strings(
        (words.bounds[text_indices] + starts)[passage_indices] + offsets
    )
    return to_list_array(strings, lengths_to_offsets(lengths))


def _deduplicate_windows(
    item_windows: DataFrame, containment: float, shingle_words: int
) -> DataFrame:
    """Deduplicate windows and add the shingle `width` and minimum shingle overlap (`needs`)."""
    windows = item_windows.select("window_id", "words").distinct()
    with_width = windows.withColumn("width", least(size("words"), lit(shingle_words)))
    return with_width.selectExpr(
        "*", f"ceil({containment}BD * (size(words) - width + 1)) AS needs"
    )


def _build_prefix_index(
    windows: DataFrame, texts: DataFrame, widths: list[int], materialize: Stage
) -> DataFrame:
    """Index just enough of each window's rarest shingles that any match must contain one."""
    max_width = max(widths, default=1)

    @arrow_udf("array<long>")
    def hash_shingles(window_texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(window_texts)
        by_width = [
            to_list_array(*words.shingles(width)) for width in range(1, max_width + 1)
        ]
        indices = (np.minimum(words.counts, max_width) - 1) * len(
            window_texts
        ) + np.arange(len(window_texts))
        return pa.concat_arrays(by_width).take(indices)

    exploded = posexplode(hash_shingles(array_join("words", " "))).alias(
        "offset", "shingle"
    )
    shingles = materialize(windows.select("window_id", exploded))
    corpus_counts = _count_shingles(
        texts, build_bloom_filter(shingles, "shingle"), widths
    )
    # Count benchmark occurrences too, to keep template boilerplate out of the prefixes.
    partial_counts = corpus_counts.union(shingles.selectExpr("shingle", "1L"))
    frequencies = materialize(
        aggregate(partial_counts, ["shingle"], {"uses": "sum(uses)"})
    )
    sorted_shingles = aggregate(
        shingles.join(frequencies, "shingle"),
        ["window_id"],
        {"ordered": "sort_array(collect_list(struct(uses, shingle, offset)))"},
    )
    prefix_expr = "inline(slice(ordered, 1, int(size(ordered) - needs + 1)))"
    return windows.join(sorted_shingles, "window_id").selectExpr(
        *windows.columns, prefix_expr
    )


def _count_shingles(
    texts: DataFrame, bloom_filter: Broadcast, widths: list[int]
) -> DataFrame:
    """Return per-batch partial counts of the corpus shingles that pass the Bloom filter."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"], NOT_ALPHANUMERIC)
            for width in widths:
                hashes, _ = words.shingles(width)
                hits = hashes[probe_bloom_filter(bloom_filter.value, hashes)]
                yield pa.record_batch(
                    [*np.unique(hits, return_counts=True)], ["shingle", "uses"]
                )

    return texts.select("text").mapInArrow(count_partition, "shingle long, uses long")


def _build_probes(
    texts: DataFrame, bloom_filter: Broadcast, context_sizes: Mapping[int, int]
) -> DataFrame:
    """Return a row with context for each Bloom filter hit, plus one null-shingle row per text."""

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"], NOT_ALPHANUMERIC)
            word_counts = pa.record_batch(
                {"document": batch["document"], "n_words": words.counts}
            )
            nulls = [pa.nulls(len(word_counts), field.type) for field in probe_schema]
            names = [*word_counts.column_names, *probe_schema.names]
            yield pa.record_batch([*word_counts.columns, *nulls], names)
            for width, context_size in context_sizes.items():
                for text_indices, *columns in _iter_probe_batches(
                    words, bloom_filter.value, width, context_size
                ):
                    yield pa.record_batch(
                        [*word_counts.take(text_indices).columns, *columns], names
                    )

    probe_schema = to_arrow_schema(StructType.fromDDL(_PROBE_SCHEMA))
    key_type = f"struct<doc_id: {dict(texts.dtypes)['doc_id']}, text_hash: long>"
    keyed_texts = texts.select(
        struct("doc_id", "text_hash").cast(key_type).alias("document"), "text"
    )
    return keyed_texts.mapInArrow(
        probe_partition, f"document {key_type}, n_words long, {_PROBE_SCHEMA}"
    )


def _iter_probe_batches(
    words: TokenizedTexts, bloom_filter: np.ndarray, width: int, context_size: int
) -> Iterator[tuple]:
    """Yield the text index and `_PROBE_SCHEMA` columns per Bloom filter hit, in bounded batches."""
    hashes, offsets = words.shingles(width)
    hit_indices = probe_bloom_filter(bloom_filter, hashes)
    batch_size = max(_WORDS_PER_BATCH // (width + 2 * context_size), 1)
    for i in range(0, len(hit_indices), batch_size):
        indices = hit_indices[i : i + batch_size]
        text_indices = np.searchsorted(offsets, indices, "right") - 1
        positions = (indices - offsets[text_indices]).astype(np.int32)
        starts = np.maximum(positions - context_size, 0)
        lengths = (
            np.minimum(positions + width + context_size, words.counts[text_indices])
            - starts
        )
        yield text_indices, hashes[indices], positions, starts, _extract_passages(
            words, text_indices, starts, lengths
        )


def _find_matches(probes: DataFrame, prefix_index: DataFrame) -> DataFrame:
    """Join on prefix shingles, apply the length and position filters, and verify the candidates."""
    candidates = (
        probes.join(prefix_index, "shingle")
        .where(
            "size(words) <= n_words AND position - offset BETWEEN 0 AND n_words - size(words)"
        )
        .withColumn("start", expr("position - offset"))
        .withColumn(
            "passage", expr("slice(context, start - context_start + 1, size(words))")
        )
    )
    matching_positions = (
        "filter(sequence(1, size(words) - width + 1),"
        " place -> slice(passage, place, width) = slice(words, place, width))"
    )
    verified = candidates.where(
        f"passage = words OR size({matching_positions}) >= needs"
    )
    return verified.selectExpr(
        "document", "window_id", "start", "start + size(words) AS end"
    )


def _merge_ranges(ranges_col: str) -> Column:
    """Sort ranges and merge those that overlap or are adjacent."""

    def merge_spans(spans: list[dict]) -> list[dict]:
        merged: list[dict] = []
        for span in sorted(spans, key=lambda span: span["start"]):
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        return merged

    @arrow_udf(_SPANS_TYPE)
    def merge_spans_udf(span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [merge_spans(spans.as_py()) for spans in span_lists], span_lists.type
        )

    return merge_spans_udf(ranges_col)
