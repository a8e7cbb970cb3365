"""Vectorized Aho-Corasick automaton that advances many words by one character per step."""

from collections.abc import Container, Iterator, Sequence

import numpy as np
import pandas as pd

_CODE_POINT_BITS = 21


class AhoCorasickAutomaton:
    """Finds the patterns that end at each position in a word.

    Each state represents a pattern prefix. State 0 is the root (the empty prefix) and is the
    initial state for every word.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        prefixes = sorted(
            {pattern[:end] for pattern in patterns for end in range(len(pattern) + 1)}
        )
        state_ids = {prefix: state_id for state_id, prefix in enumerate(prefixes)}
        pattern_ids = {pattern: index for index, pattern in enumerate(patterns)} | {
            "": -1
        }
        # Edge i encodes a (state, character) pair and transitions to state i + 1.
        self._edges = pd.Index(
            [
                state_ids[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        self._fallback = np.array(
            [state_ids[_longest_suffix(p[1:], state_ids)] for p in prefixes]
        )
        self._longest = np.array(
            [pattern_ids[_longest_suffix(p, pattern_ids)] for p in prefixes]
        )
        self._shorter = np.array(
            [pattern_ids[_longest_suffix(p[1:], pattern_ids)] for p in patterns]
        )

    def advance(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return each word's next state after consuming one character."""
        next_states = (
            self._edges.get_indexer(states << _CODE_POINT_BITS | code_points) + 1
        )
        failed = np.flatnonzero((next_states == 0) & (states > 0))
        if len(failed):
            next_states[failed] = self.advance(
                self._fallback[states[failed]], code_points[failed]
            )
        return next_states

    def matches(self, states: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, pattern ids) for matches ending at `states`, longest first."""
        word_indices = np.arange(len(states))
        pattern_ids = self._longest[states]
        while len(matched := np.flatnonzero(pattern_ids >= 0)):
            word_indices = word_indices[matched]
            pattern_ids = pattern_ids[matched]
            yield word_indices, pattern_ids
            pattern_ids = self._shorter[pattern_ids]


def _longest_suffix(text: str, candidates: Container[str]) -> str:
    while text not in candidates:
        text = text[1:]
    return text
