"""Tests that byte-level word tokenization and shingling match a regex-based reference."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from searchtide.llm.arrays import SLICE_BYTES, slice_by_text_bytes
from searchtide.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from tests.llm import plain

TEXT_FRAGMENTS = [
    "a",
    "A",
    "É",
    "é",
    " ",
    " ",
    "\n",
    "\x0b",
    "\x00",
    "-",
    "\xa0",
    "🌮",
    "abcdefgh",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
TEXT_LIST_STRATEGY = st.lists(st.none() | TEXT_STRATEGY, max_size=6)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(TEXT_LIST_STRATEGY)
def test_words_match_reference_and_map_one_to_one_to_hashes(texts):
    for actual, tokenize in (
        (TokenizedTexts(pa.array(texts, pa.string())), plain.words),
        (
            TokenizedTexts(pa.array(texts, pa.string()), NOT_ALPHANUMERIC),
            plain.alphanumeric_words,
        ),
    ):
        expected = [word for text in texts for word in tokenize(text)]
        assert actual.counts.tolist() == [len(tokenize(text)) for text in texts]
        assert actual.strings(np.arange(len(expected))).to_pylist() == expected
        assert (
            len(set(zip(expected, actual.hashes)))
            == len(set(expected))
            == len(set(actual.hashes))
        )


@HYPOTHESIS_SETTINGS
@given(TEXT_LIST_STRATEGY, st.integers(1, 4))
def test_hashed_shingle_overlaps_match_reference(texts, width):
    hashes, offsets = TokenizedTexts(pa.array(texts, pa.string())).shingle_sets(width)
    actual = [set(hashes[start:end]) for start, end in pairwise(offsets)]
    expected = [set(plain.make_ngrams(plain.words(text), width)) for text in texts]
    overlaps = [[len(a & b) for a in sets for b in sets] for sets in (actual, expected)]
    assert overlaps[0] == overlaps[1]


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array([None, "x" * 3 * SLICE_BYTES, "", "y" * SLICE_BYTES, "z"])
    assert list(slice_by_text_bytes(texts)) == [slice(0, 2), slice(2, 4), slice(4, 5)]
