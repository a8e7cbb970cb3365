"""Tokenize batches of texts and hash their words and shingles at the byte level with NumPy."""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from searchtide.llm.arrays import (
    lengths_to_offsets,
    explode_indices,
    slice_by_text_bytes,
)

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of texts split into words, with ASCII letters lowercased. Null texts have no words.

    Words are indexed across the whole batch; text i spans `bounds[i]` to `bounds[i + 1]`.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE) -> None:
        raw = texts.cast(pa.large_binary()).fill_null(b"")
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        # Pad with trailing spaces so the last word can be read eight bytes at a time.
        self._bytes = b" ".join([b"", *raw.to_pylist(), b" " * 8]).translate(
            translation_table
        )
        in_word = np.frombuffer(self._bytes, np.uint8) != ord(" ")
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = self._edges[::2].copy()
        self.lengths = self._edges[1::2] - self._starts
        self.bounds = np.searchsorted(
            self._starts, lengths_to_offsets(pc.binary_length(raw).to_numpy() + 1)
        )
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        hashes = _mix_bits(self._load(self._starts, self.lengths)) + self.lengths.view(
            np.uint64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        extra_block_counts = (self.lengths[long_words] - 1) // 8
        parent_indices, positions = explode_indices(extra_block_counts)
        word_indices = long_words[parent_indices]
        offsets = 8 * (positions + 1)
        block_hashes = _mix_bits(
            self._load(
                self._starts[word_indices] + offsets,
                self.lengths[word_indices] - offsets,
            )
        )
        block_hashes = _mix_bits(block_hashes + offsets.view(np.uint64) * _GOLDEN)
        hashes[long_words] += np.add.reduceat(
            block_hashes, lengths_to_offsets(extra_block_counts)[:-1]
        )
        return _mix_bits(hashes)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices."""
        if len(indices) == 0:
            return pa.array([], pa.string())
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(self._edges) - 1, pa.py_buffer(self._edges), pa.py_buffer(self._bytes)
        )
        return words_and_separators.take(2 * indices).cast(pa.string())

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's `width`-word shingle hashes, in order, and the per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return self._runs(width, counts), lengths_to_offsets(counts)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, sorted, and the per-text offsets.

        A text with at least one word but fewer than `width` yields one shingle of all its words.
        """
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        hashes = self._runs(width, counts)
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        unique_indices = np.flatnonzero(is_first)
        return hashes[unique_indices], np.searchsorted(unique_indices, offsets)

    def _runs(self, width: int, counts: np.ndarray) -> np.ndarray:
        """Hash the first `counts` shingles of each text, zero-padding past the end of the text."""
        padded = np.insert(self.hashes, np.repeat(self.bounds[1:], width - 1), 0)
        shingle_hashes = padded.copy()
        for step in range(1, width):
            shingle_hashes *= _GOLDEN
            shingle_hashes[:-step] += padded[step:]
        mask_run_lengths = np.column_stack(
            [counts, self.counts + width - 1 - counts]
        ).ravel()
        mask = np.repeat(np.tile([True, False], len(counts)), mask_run_lengths)
        return _mix_bits(shingle_hashes[mask]).view(np.int64)

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian integer."""
        sliding_windows = np.ndarray(
            len(self._bytes) - 7, "<u8", self._bytes, strides=1
        )
        return sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def word_count(text: Column | str) -> Column:
    """Count the words in a text, splitting on ASCII whitespace. Null counts as 0."""

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    TokenizedTexts(texts[chunk]).counts
                    for chunk in slice_by_text_bytes(texts)
                ]
            )
        )

    return count_words(text)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers in place."""
    values ^= values >> 30
    values *= _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values
