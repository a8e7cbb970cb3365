"""Exact Jaccard similarity join on word shingles, using adaptive prefix filtering.

Shingles are globally ordered by ascending frequency. If two sets of sizes m and n share at least o
shingles, their prefixes of length m - o + l and n - o + l share at least l. A longer prefix costs
more index rows but leaves fewer candidate pairs to verify, so l is chosen per document from an
estimate of both costs (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, xxhash64

from searchtide.llm.arrays import (
    to_list_array,
    split_batches,
    explode_indices,
    slice_by_text_bytes,
)
from searchtide.llm.frames import pack, read_table, unpack, with_group_extreme
from searchtide.llm.words import TokenizedTexts
from searchtide.operators.combine import aggregate, top_per_group
from searchtide.operators.graph import connected_components
from searchtide.operators.lineage import Stage, stage, staging
from searchtide.operators.lookup import lookup

# 512-bit parity bitmap in which each shared shingle flips one bit. The Hamming distance is a lower
# bound on the size of the symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
_PARITY_COLUMNS = [f"parity_{word}" for word in range(8)]
_POSTINGS_SCHEMA = ", ".join(
    f"{name} long"
    for name in (
        "shingle",
        "doc_id",
        "size",
        "unshared",
        "rank",
        "needed",
        *_PARITY_COLUMNS,
    )
)
# Maximum number of leaders to compare each document with before the exhaustive pass.
_MAX_LEADER_CANDIDATES = 3


def cluster_similar_documents(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_matches: int = 8,
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`) into connected components of similar pairs.

    Returns one row per id: `doc_id`, `n_shingles` and `component_id`, the cluster's minimum id.
    Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by their
    64-bit hashes. Candidate pairs are never capped or sampled.

    A text shorter than a shingle produces one shingle. A null or blank text produces none and forms
    a singleton cluster. Rows with a null id are dropped. Rows with the same id are treated as one
    document, represented by one deterministically chosen text. Other columns are ignored.

    Args:
        documents: the corpus.
        shingle_words: the number of words in a shingle.
        threshold: the minimum Jaccard similarity (inclusive) for two documents to match.
        max_matches: the upper limit on shared prefix shingles required of a candidate pair.
    """
    with _open_similarity_join(
        documents.sparkSession, shingle_words, threshold, max_matches
    ) as join:
        shingle_sets, candidate_texts = join.fold_copies(documents)
        members = join.linked_members(candidate_texts)
        return stage(
            shingle_sets.join(
                members, col("original") == col("node"), "left"
            ).selectExpr(
                "doc_id",
                "size AS n_shingles",
                "if(size = 0, doc_id, coalesce(least_id, original)) AS component_id",
            )
        )


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_matches: int = 8,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's set membership.

    Pairs have `doc_id`, a greater id `other` and their `similarity`. Memberships map each `doc_id`
    to its `original`, the minimum id with the same non-empty shingle set. The number of pairs is
    quadratic in the size of a near-duplicate group. `cluster_similar_documents` uses the same
    matching rules but avoids that cost.
    """
    with _open_similarity_join(
        documents.sparkSession, shingle_words, threshold, max_matches
    ) as join:
        shingle_sets, candidate_texts = join.fold_copies(documents)
        memberships = shingle_sets.selectExpr(
            "doc_id", "if(size = 0, doc_id, original) AS original"
        )
        return stage(join.all_links(candidate_texts)), stage(memberships)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one full row for the minimum id of each cluster from `cluster_similar_documents`.

    If that id has several texts, keep the one that was used for the similarity comparison.
    """
    clusters = cluster_similar_documents(documents, shingle_words, threshold)
    canonical_ids = clusters.filter("doc_id = component_id").select("doc_id")
    packed_rows = pack(documents, doc_id=col("doc_id").cast("long"))
    canonical_rows = packed_rows.join(canonical_ids, "doc_id", "left_semi")
    return unpack(
        aggregate(
            canonical_rows, ["doc_id"], {"row": "max_by(row, xxhash64(row.text))"}
        )
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the documents table using four-word shingles and a Jaccard threshold of 0.85."""
    return cluster_similar_documents(read_table(spark, sf_dir, "documents"), 4, 0.85)


@dataclass(frozen=True)
class _SimilarityJoin:
    """Settings and steps for one run of the similarity join.

    Potential hot keys (shingles, leaders and clusters) are either aggregated before the shuffle or
    joined between two materialised tables, so adaptive query execution can split skewed partitions.
    """

    width: int
    threshold: Fraction
    max_matches: int
    keep: Stage

    def fold_copies(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Deduplicate documents with identical shingle sets.

        Returns each id's set `size` and canonical id (`original`), and the texts of the canonical
        documents that could match another document.
        """
        texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text").dropna(
            subset="doc_id"
        )
        dedup_aggs = {name: f"max_by({name}, version)" for name in ("size", "digest")}
        shingle_sets = self.keep(
            aggregate(_hash_shingle_sets(texts, self.width), ["doc_id"], dedup_aggs)
        )
        shingle_sets = self.keep(
            with_group_extreme(shingle_sets, "digest", F.min, "doc_id", "original")
        )
        return shingle_sets, self._linkable_texts(texts, shingle_sets)

    def linked_members(self, texts: DataFrame) -> DataFrame:
        """Return each matched document (`node`) with the minimum id in its cluster (`least_id`).

        A first pass, linear in the index size, links near duplicates to their most typical member
        (the leader). The exhaustive pass then skips pairs within those clusters, since they cannot
        change the connected components.
        """
        postings = self.keep(self._postings(texts))
        initial_clusters = self._components(
            self._verified(self._leader_pairs(postings), texts)
        )
        labelled_postings = postings.join(
            initial_clusters, col("doc_id") == col("node"), "left"
        ).select(*postings.columns, coalesce("component", "doc_id").alias("component"))
        cross_cluster_pairs = self._verified(
            self._pairs_between_classes(self.keep(labelled_postings)), texts
        )
        members = self._components(
            cross_cluster_pairs.drop("similarity").union(initial_clusters)
        )
        members = with_group_extreme(members, "component", F.min, "node", "least_id")
        return self.keep(members.select("node", "least_id"))

    def all_links(self, texts: DataFrame) -> DataFrame:
        """Return all similar pairs by running only the exhaustive pass, on singleton clusters."""
        postings = self.keep(
            self._postings(texts).withColumn("component", col("doc_id"))
        )
        return self._verified(self._pairs_between_classes(postings), texts).selectExpr(
            "least(doc_id, other) AS doc_id",
            "greatest(doc_id, other) AS other",
            "similarity",
        )

    def _components(self, pairs: DataFrame) -> DataFrame:
        edges = pairs.selectExpr("doc_id AS node", "other AS neighbour")
        return self.keep(connected_components(edges).select("node", "component"))

    def _linkable_texts(self, texts: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return one text per distinct set, pruning sets whose whole prefix is unique to them.

        For most documents, a fixed fraction of the hash range contains enough unique shingles to
        rule out a match. Only that fraction is shuffled for the whole corpus, and the remaining
        documents are then processed in full.
        """
        hash_fraction = min(1.5 * float(1 - self.threshold), 1.0)
        doc_frequencies = aggregate(
            _explode_shingles(texts, self.width, hash_fraction),
            ["shingle"],
            {"n": "count(1)", "id": "min(doc_id)"},
        )
        unique_counts = (
            doc_frequencies.filter("n = 1").groupBy(col("id").alias("doc_id")).count()
        )
        canonical_sets = shingle_sets.filter("doc_id = original AND size > 0").join(
            unique_counts, "doc_id", "left"
        )
        candidate_sets = canonical_sets.filter(
            self._reaches("size - coalesce(count, 0)", "size")
        )
        candidate_texts = lookup(
            texts, self.keep(candidate_sets.select("doc_id")), ["doc_id"], "left_semi"
        )
        return self.keep(
            aggregate(
                candidate_texts, ["doc_id"], {"text": "max_by(text, xxhash64(text))"}
            )
        )

    def _postings(self, texts: DataFrame) -> DataFrame:
        """Build an inverted index of the prefix shingles that occur in more than one document."""
        shingles = _explode_shingles(texts, self.width)
        shared_shingles = self.keep(
            shingles.groupBy("shingle").count().filter("count > 1")
        )
        sorted_shingles = aggregate(
            shingles.join(shared_shingles, "shingle"),
            ["doc_id", "size"],
            {"shared": "sort_array(collect_list(struct(count, shingle)))"},
        )
        threshold = self.threshold
        max_matches = self.max_matches
        return sorted_shingles.mapInArrow(
            lambda batches: (
                _extract_prefixes(batch, threshold, max_matches) for batch in batches
            ),
            f"{_POSTINGS_SCHEMA}, typicality float",
        )

    def _leader_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each document with the most typical similar-sized documents in its posting lists."""
        leaders = aggregate(
            postings.withColumn("size_class", expr("floor(8 * log2(size))")),
            ["shingle", "size_class"],
            {"leader": "max(struct(typicality, doc_id, size, rank))"},
        ).selectExpr(
            "shingle",
            "leader.doc_id AS other",
            "leader.size AS other_size",
            "leader.rank AS other_rank",
        )
        matches = postings.join(self.keep(leaders), "shingle").filter("doc_id != other")
        pairs = self._candidates(matches)
        return top_per_group(
            pairs, ["doc_id"], "count DESC, other", _MAX_LEADER_CANDIDATES, "choice"
        )

    def _pairs_between_classes(self, postings: DataFrame) -> DataFrame:
        """Return all cross-cluster candidate pairs, with the larger set as the probe side.

        Probes are first joined to one summary row per shingle, cluster and size. They are joined to
        that group's documents only if its best-case bounds pass the filters.
        """
        index_columns = ["component", "size", "unshared", "rank", *_PARITY_COLUMNS]
        index = postings.filter(
            f"rank <= size - {self._overlap('size', 'size')} + {self.max_matches}"
        ).selectExpr(
            "shingle",
            "doc_id AS other",
            *(f"{name} AS other_{name}" for name in index_columns),
        )
        group_keys = ["shingle", "other_component", "other_size"]
        summary_aggs = {
            **{name: f"min({name})" for name in ("other_rank", "other_unshared")},
            **{f"all_{name}": f"bit_and(other_{name})" for name in _PARITY_COLUMNS},
            **{f"any_{name}": f"bit_or(other_{name})" for name in _PARITY_COLUMNS},
        }
        probes = postings.join(
            self.keep(aggregate(index, group_keys, summary_aggs)), "shingle"
        ).filter(
            expr("component != other_component")
            & expr(
                "other_size < size OR other_size = size AND other_component < component"
            )
            & self._in_both_prefixes()
            & self._near_enough(
                f"{name} & ~any_{name} | ~{name} & all_{name}"
                for name in _PARITY_COLUMNS
            )
        )
        matches = probes.drop(*summary_aggs).join(index, group_keys)
        bitmap_filter = self._near_enough(
            f"{name} ^ other_{name}" for name in _PARITY_COLUMNS
        )
        return self._candidates(matches.filter(bitmap_filter))

    def _candidates(self, matches: DataFrame) -> DataFrame:
        """Return pairs whose prefix overlap meets the probe document's required match count."""
        grouped_matches = matches.filter(self._in_both_prefixes()).groupBy(
            "doc_id", "other", "needed"
        )
        return grouped_matches.count().filter("count >= needed")

    def _verified(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Compute each pair's exact Jaccard `similarity` and keep those that meet the threshold."""
        other_texts = texts.selectExpr("doc_id AS other", "text AS other_text")
        text_pairs = (
            pairs.select("doc_id", "other")
            .join(texts, "doc_id")
            .join(other_texts, "other")
        )
        verify = partial(
            _verify_candidate_pairs, width=self.width, threshold=self.threshold
        )
        return text_pairs.mapInArrow(
            verify, "doc_id long, other long, similarity double"
        )

    def _in_both_prefixes(self) -> Column:
        """Build the length and prefix filters, with prefix lengths based on the pair's sizes."""
        min_overlap = self._overlap("size", "other_size")
        return expr(
            f"{self._reaches('least(size, other_size)', 'greatest(size, other_size)')}"
            f" AND rank <= size - {min_overlap} + needed"
            f" AND other_rank <= other_size - {min_overlap} + needed"
        )

    def _near_enough(self, differing_bits: Iterable[str]) -> Column:
        """Build the bitmap filter, which prunes pairs by a lower bound on symmetric difference."""
        hamming_distance = " + ".join(f"bit_count({bits})" for bits in differing_bits)
        max_difference = (
            f"size + other_size - 2 * {self._overlap('size', 'other_size')}"
        )
        return expr(
            f"unshared + other_unshared + {hamming_distance} <= {max_difference}"
        )

    def _reaches(self, count: str, total: str) -> str:
        return f"{self.threshold.denominator} * ({count}) >= {self.threshold.numerator} * {total}"

    def _overlap(self, size: str, other_size: str) -> str:
        """Return SQL for the minimum overlap that sets of these sizes need in order to match."""
        numerator = self.threshold.numerator
        denominator = sum(self.threshold.as_integer_ratio())
        return f"(({numerator} * ({size} + {other_size}) + {denominator - 1}) DIV {denominator})"


@contextmanager
def _open_similarity_join(
    spark: SparkSession, width: int, threshold: float, matches: int
) -> Iterator[_SimilarityJoin]:
    if not 0 < threshold <= 1 or min(width, matches) < 1:
        raise ValueError(
            "The threshold must be in (0, 1], and the other settings at least 1"
        )
    with staging(spark) as materialise:
        yield _SimilarityJoin(
            width, Fraction(threshold).limit_denominator(10**6), matches, materialise
        )


def choose_match_count(rows_scanned: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the required prefix match count with the lowest estimated cost for each document.

    `rows_scanned[d, l - 1]` is the number of index rows scanned for document d when l matches are
    required. Every l rows yield at most one candidate, and a longer prefix never yields more
    candidates than a shorter one. Verifying a candidate costs about one index row per shingle.
    """
    candidate_counts = np.minimum.accumulate(
        rows_scanned // np.arange(1, rows_scanned.shape[1] + 1), axis=1
    )
    return (
        np.argmin(
            rows_scanned + candidate_counts * sizes[:, None].astype(float), axis=1
        )
        + 1
    )


def _extract_prefixes(
    batch: pa.RecordBatch, threshold: Fraction, max_matches: int
) -> pa.RecordBatch:
    """Truncate each document's shared shingles to its prefix. Unshared shingles rank first."""
    sizes = batch["size"].to_numpy()
    n_shared = batch["shared"].value_lengths().to_numpy()
    doc_frequencies, shingles = (
        field.to_numpy() for field in batch["shared"].flatten().flatten()
    )
    numerator, denominator = threshold.as_integer_ratio()
    overlap_with_smaller = -(-numerator * sizes // denominator)
    overlap_with_larger = -(-2 * numerator * sizes // (numerator + denominator))

    starts = np.cumsum(n_shared) - n_shared
    cumulative_postings = np.concatenate([[0], np.cumsum(doc_frequencies - 1)])
    probe_lengths = (n_shared - overlap_with_smaller)[:, None] + np.arange(
        1, max_matches + 1
    )
    ends = starts[:, None] + np.clip(probe_lengths, 0, n_shared[:, None])
    rows_scanned = cumulative_postings[ends] - cumulative_postings[starts, None]
    required_matches = np.minimum(
        choose_match_count(rows_scanned, sizes), overlap_with_smaller
    )

    prefix_lengths = n_shared + np.maximum(
        required_matches - overlap_with_smaller, max_matches - overlap_with_larger
    )
    doc_indices, positions = explode_indices(
        np.where(
            n_shared < overlap_with_smaller, 0, np.minimum(prefix_lengths, n_shared)
        )
    )
    typicality = np.add.reduceat(np.log(doc_frequencies), starts) / sizes
    return pa.record_batch(
        {
            "shingle": shingles[starts[doc_indices] + positions],
            "doc_id": batch["doc_id"].take(doc_indices),
            "size": sizes[doc_indices],
            "unshared": (sizes - n_shared)[doc_indices],
            "rank": (sizes - n_shared)[doc_indices] + positions + 1,
            "needed": required_matches[doc_indices],
            **dict(
                zip(
                    _PARITY_COLUMNS,
                    _compute_parity_bitmaps(shingles, n_shared)[:, doc_indices],
                )
            ),
            "typicality": typicality[doc_indices].astype(np.float32),
        }
    )


def _compute_parity_bitmaps(shingles: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
    bitmaps = np.zeros((len(_PARITY_COLUMNS), len(n_shared)), np.int64)
    indices = ((shingles >> 6) % len(_PARITY_COLUMNS), explode_indices(n_shared)[0])
    np.bitwise_xor.at(bitmaps, indices, 1 << (shingles & 63))
    return bitmaps


def _hash_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Compute the size and a 128-bit digest of each row's shingle set."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, offsets = TokenizedTexts(batch["text"]).shingle_sets(width)
            digests = [
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
            columns = [batch["doc_id"], batch["version"], np.diff(offsets), digests]
            yield pa.record_batch(columns, ["doc_id", "version", "size", "digest"])

    versioned_texts = texts.withColumn("version", xxhash64("text"))
    return versioned_texts.mapInArrow(
        compute_digests, "doc_id long, version long, size long, digest binary"
    )


def _explode_shingles(
    texts: DataFrame, width: int, hash_fraction: float = 1.0
) -> DataFrame:
    """Emit each document's distinct shingles in the lowest `hash_fraction` of the hash range."""
    max_hash = max(int(hash_fraction * 2**64) - 1, 0) - 2**63

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, offsets = TokenizedTexts(batch["text"]).shingle_sets(width)
            selected_indices = np.flatnonzero(hashes <= max_hash)
            shingle_lists = to_list_array(
                hashes[selected_indices], np.searchsorted(selected_indices, offsets)
            )
            columns = [batch["doc_id"], np.diff(offsets), shingle_lists]
            yield pa.record_batch(columns, ["doc_id", "size", "set"])

    shingle_sets = texts.mapInArrow(
        extract_shingles, "doc_id long, size long, set array<long>"
    )
    return shingle_sets.select("doc_id", "size", explode("set").alias("shingle"))


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    def build_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
        hashes, offsets = TokenizedTexts(texts).shingle_sets(width)
        return [hashes[start:end] for start, end in pairwise(offsets.tolist())]

    def score_pair(left: np.ndarray, right: np.ndarray) -> float | None:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        jaccard = Fraction(overlap, len(left) + len(right) - overlap)
        return float(jaccard) if jaccard >= threshold else None

    for batch in batches:
        for pairs in (
            batch[row_slice]
            for row_slice in slice_by_text_bytes(batch["text"], batch["other_text"])
        ):
            scores = map(
                score_pair,
                build_shingle_sets(pairs["text"]),
                build_shingle_sets(pairs["other_text"]),
            )
            ids = pairs.select(["doc_id", "other"])
            yield ids.append_column(
                "similarity", pa.array(scores, pa.float64())
            ).drop_null()
