"""Count subword tokens for a given vocabulary without encoding the texts.

A batch of texts is split into words at boundaries that no piece can span, and each distinct word is
counted once. Short words are processed together, with one vectorized operation per step. Long words
would leave those steps with very few active rows, so they are counted individually, as are words
with unknown characters.
"""

import math
import sys
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from heapq import heappop, heappush
from itertools import groupby
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa

from searchtide.llm.arrays import lengths_to_offsets, sum_lists
from searchtide.llm.automaton import AhoCorasickAutomaton

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

MAX_SHORT_WORD_LENGTH = 32
# Low bits per character in a bigram key. A collision is harmless: it only leaves two words joined.
_NEIGHBOUR_BITS = 11


class DistinctWords(NamedTuple):
    """Dictionary-encoded texts: each distinct word's code points and each text's word indices."""

    code_points: np.ndarray
    word_bounds: np.ndarray
    numbers: np.ndarray
    text_bounds: np.ndarray


class PieceCounter(ABC):
    """Base class for counting tokens in normalised text.

    A character that is not itself a vocabulary piece is unknown. With `byte_fallback`, it counts as
    one token per UTF-8 byte; otherwise, each run of unknown characters counts as one token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._scores = scores
        self._byte_fallback = byte_fallback
        self._piece_of_character = np.full(sys.maxunicode + 1, -1, np.int32)
        for piece_id, piece in enumerate(scores):
            if len(piece) == 1:
                self._piece_of_character[ord(piece)] = piece_id
        left_codes = _code_points([piece[:-1] for piece in scores])
        right_codes = _code_points([piece[1:] for piece in scores])
        self._in_one_piece = np.zeros(1 << 2 * _NEIGHBOUR_BITS, bool)
        self._in_one_piece[_neighbour_keys(left_codes, right_codes)] = True

    def count(self, text: str) -> int:
        """Return the number of tokens in a text."""
        return int(self.count_words(self.words([text]))[0])

    def words(self, texts: Sequence[str]) -> DistinctWords:
        """Split texts into words at boundaries that no piece or unknown-character run can span."""
        codes = _code_points(texts)
        text_starts = lengths_to_offsets([len(text) for text in texts])
        is_joined = np.zeros(len(codes) + 1, bool)
        is_joined[1:-1] = self._in_one_piece[_neighbour_keys(codes[:-1], codes[1:])]
        if not self._byte_fallback:
            is_unknown = self._piece_of_character[codes] < 0
            is_joined[1:-1] |= is_unknown[:-1] & is_unknown[1:]
        is_joined[text_starts] = False
        split_points = np.flatnonzero(~is_joined)
        buffers = [
            None,
            pa.py_buffer(split_points * codes.itemsize),
            pa.py_buffer(codes),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(split_points) - 1, buffers
        ).dictionary_encode()
        _, offset_buffer, data_buffer = words.dictionary.buffers()
        bounds = (
            np.frombuffer(offset_buffer, np.int64, len(words.dictionary) + 1)
            // codes.itemsize
        )
        return DistinctWords(
            np.frombuffer(data_buffer, codes.dtype, bounds[-1]),
            bounds,
            words.indices.to_numpy(),
            np.searchsorted(split_points, text_starts),
        )

    def count_words(self, words: DistinctWords) -> np.ndarray:
        """Count tokens per text. `words` may come from any counter with the same vocabulary."""
        codes = words.code_points
        bounds = words.word_bounds
        lengths = np.diff(bounds)
        unknown_counts = sum_lists(self._piece_of_character[codes] < 0, bounds)
        is_batchable = (lengths <= MAX_SHORT_WORD_LENGTH) & (unknown_counts == 0)
        counts = np.zeros(len(lengths), np.int64)
        if len(word_ids := np.flatnonzero(is_batchable)):
            word_ids = word_ids[np.argsort(-lengths[word_ids], kind="stable")]
            counts[word_ids] = self._count_together(
                codes, bounds[word_ids], lengths[word_ids]
            )
        for word_id in np.flatnonzero(~is_batchable):
            word = (
                codes[bounds[word_id] : bounds[word_id + 1]]
                .tobytes()
                .decode("utf-32-le")
            )
            counts[word_id] = self._count_singly(word)
        return sum_lists(counts[words.numbers], words.text_bounds)

    @abstractmethod
    def _count_together(
        self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Count tokens for a batch of short words with no unknown characters.

        The words are slices of `codes` and must be sorted by descending length.
        """

    @abstractmethod
    def _count_singly(self, word: str) -> int:
        """Count tokens in a single word of any length, which may contain unknown characters."""


class UnigramCounter(PieceCounter):
    """Counts tokens in the highest-scoring segmentation (Kudo, "Subword regularization", 2018).

    An Aho-Corasick automaton finds the pieces ending at each position. The Viterbi recursion stores
    only a score and a token count per position, with no lattice, backpointers or token ids. Ties
    are broken in favour of the longer final piece. Scores are accumulated in double precision.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        super().__init__(scores, byte_fallback)
        self._piece_scores = np.array(list(scores.values()), float)
        self._piece_lengths = np.array([len(piece) for piece in scores])
        self._for_many = AhoCorasickAutomaton(list(scores))
        self._for_one = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._for_one.add_word(piece, (len(piece), score, 1))
        self._for_one.make_automaton()
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY

    def _count_together(
        self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        # Cell `row_offsets[n] + w` holds the result for word w's length-n prefix, if it exists.
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), "right")
        row_offsets = lengths_to_offsets(active_counts)
        states = np.zeros(len(starts), np.int64)
        best_scores = np.full(row_offsets[-1], -math.inf)
        counts = np.zeros(row_offsets[-1], np.int16)
        best_scores[: row_offsets[1]] = 0
        for prefix_length, num_active in enumerate(active_counts[1:], 1):
            states = self._for_many.advance(
                states[:num_active], codes[starts[:num_active] + prefix_length - 1]
            )
            for word_ids, piece_ids in self._for_many.matches(states):
                prev_cells = (
                    row_offsets[prefix_length - self._piece_lengths[piece_ids]]
                    + word_ids
                )
                cells = row_offsets[prefix_length] + word_ids
                scores = best_scores[prev_cells] + self._piece_scores[piece_ids]
                improved = np.flatnonzero(scores > best_scores[cells])
                best_scores[cells[improved]], counts[cells[improved]] = (
                    scores[improved],
                    counts[prev_cells[improved]] + 1,
                )
        return counts[row_offsets[lengths] + np.arange(len(starts))]

    def _count_singly(self, word: str) -> int:
        # Index i is the prefix ending at character i, so index -1 is the empty prefix.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_unknown = None
        for end, (length, score, num_tokens) in self._matches(word):
            score += best_scores[end - length]
            if score > best_scores[end]:
                if num_tokens is None:
                    num_tokens = int(last_unknown != end - 1)
                    last_unknown = end
                best_scores[end], counts[end] = score, counts[end - length] + num_tokens
        return counts[len(word) - 1]

    def _matches(self, word: str) -> Iterator[tuple[int, tuple]]:
        """Yield `(end, (length, score, num_tokens))` per match, longest first at each end index.

        `num_tokens` is None for an unknown character that shares a token with adjacent unknowns.
        """
        matches = self._for_one.iter(word)
        match = next(matches, None)
        for end, character in enumerate(word):
            while match and match[0] == end:
                yield match
                match = next(matches, None)
            if character not in self._scores:
                num_tokens = len(character.encode()) if self._byte_fallback else None
                yield end, (1, self._unknown_score, num_tokens)


class BpeCounter(PieceCounter):
    """Counts BPE tokens by merging the highest-scoring adjacent pair first, leftmost on ties."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        super().__init__(scores, byte_fallback)
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(scores)}
        merges = {
            piece_to_id[piece[:split]] * len(scores) + piece_to_id[piece[split:]]: piece
            for piece in scores
            for split in range(1, len(piece))
            if piece[:split] in scores and piece[split:] in scores
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array(
            [piece_to_id[piece] for piece in merges.values()], np.int64
        )
        # Unmergeable pairs resolve to index -1, which holds the -inf sentinel.
        self._merge_scores = np.array(
            [*(scores[piece] for piece in merges.values()), -math.inf]
        )

    def _count_together(
        self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        # Each iteration applies one merge to all words with `width` symbols, then batches them
        # with the words that are one symbol shorter.
        counts = np.ones(len(starts), np.int64)
        word_ids = np.empty(0, np.int64)
        symbols = np.empty((0, lengths[0]), np.int64)
        for width in range(lengths[0], 1, -1):
            new_word_ids = np.flatnonzero(lengths == width)
            new_symbols = self._piece_of_character[
                codes[starts[new_word_ids, None] + np.arange(width)]
            ]
            word_ids = np.concatenate([word_ids, new_word_ids])
            symbols = np.concatenate([symbols, new_symbols])
            counts[word_ids] = width
            keys = symbols[:, :-1] * len(self._scores) + symbols[:, 1:]
            pairs = self._pairs.get_indexer(keys.ravel()).reshape(keys.shape)
            merge_positions = self._merge_scores[pairs].argmax(axis=1)
            best_pairs = pairs[np.arange(len(word_ids)), merge_positions]
            can_merge = best_pairs >= 0
            symbols[can_merge, merge_positions[can_merge]] = self._merged[
                best_pairs[can_merge]
            ]
            keep_mask = can_merge[:, None] & (
                np.arange(width) != merge_positions[:, None] + 1
            )
            word_ids = word_ids[can_merge]
            symbols = symbols[keep_mask].reshape(-1, width - 1)
        counts[word_ids] = 1
        return counts

    def _count_singly(self, word: str) -> int:
        # Each symbol is stored at the index of its first character; its other slots are empty.
        symbols = [*word, ""]
        previous = list(range(-1, len(word)))
        heap = []

        def get_pair(start: int) -> str:
            next_symbol = symbols[start + len(symbols[start])]
            return next_symbol and symbols[start] + next_symbol

        def push_candidate(start: int) -> None:
            if (piece := get_pair(start)) in self._scores:
                heappush(heap, (-self._scores[piece], start, len(piece)))

        for start in range(len(word)):
            push_candidate(start)
        while heap:
            _, start, length = heappop(heap)
            if len(piece := get_pair(start)) == length:
                symbols[start + len(symbols[start])] = ""
                symbols[start], previous[start + length] = piece, start
                push_candidate(previous[start])
                push_candidate(start)

        count = 0
        for is_known, run in groupby(filter(None, symbols), self._scores.__contains__):
            if is_known:
                count += len(list(run))
            else:
                count += len("".join(run).encode()) if self._byte_fallback else 1
        return count


def _code_points(texts: Sequence[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")


def _neighbour_keys(left_codes: np.ndarray, right_codes: np.ndarray) -> np.ndarray:
    mask = (1 << _NEIGHBOUR_BITS) - 1
    return (left_codes & mask) << _NEIGHBOUR_BITS | right_codes & mask
