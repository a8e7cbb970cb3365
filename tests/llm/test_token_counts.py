"""Tests that token counts match reference tokenizers using the same vocabulary."""

import os
from itertools import groupby, pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from searchtide.llm.piece_counters import (
    MAX_SHORT_WORD_LENGTH,
    BpeCounter,
    UnigramCounter,
)
from searchtide.llm.token_counts import (
    DEFAULT_MODEL,
    get_counter_class,
    read_vocabulary,
    token_counts,
    with_token_counts,
)
from tests.llm import plain

# Use few distinct scores so that most texts have several equally good segmentations.
SCORES_STRATEGY = st.dictionaries(
    st.text("ab▁é", min_size=1, max_size=3), st.integers(-3, -1), min_size=1
)
# Appending these protobuf bytes to a model file sets `trainer_spec.model_type` to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


def build_reference_tokenizer(scores, byte_fallback):
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    return Unigram(
        [("\0unknown", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback
    )


def count_reference_bpe_tokens(scores, text, byte_fallback):
    symbols = list(text)
    while merges := [
        (-scores[left + right], pos)
        for pos, (left, right) in enumerate(pairwise(symbols))
        if left + right in scores
    ]:
        _, pos = min(merges)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    if byte_fallback:
        return sum(
            1 if symbol in scores else len(symbol.encode()) for symbol in symbols
        )
    runs = groupby(symbols, lambda symbol: symbol in scores)
    return sum(len(list(run)) if in_vocabulary else 1 for in_vocabulary, run in runs)


@pytest.fixture(scope="module")
def model_path():
    return str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL)


@pytest.fixture(scope="module")
def model(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def merge_counter(model):
    return BpeCounter(*read_vocabulary(model))


@pytest.fixture(scope="module")
def true_counts(model):
    unigram = build_reference_tokenizer(*read_vocabulary(model))
    return lambda text: (
        len(model.encode(text or "")),
        len(unigram.tokenize(model.normalize(text or ""))),
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(SCORES_STRATEGY, st.text("aab▁▁é🌮", max_size=14), st.booleans())
def test_handles_ties_and_unknown_characters(scores, text, byte_fallback):
    expected = len(build_reference_tokenizer(scores, byte_fallback).tokenize(text))
    assert UnigramCounter(scores, byte_fallback).count(text) == expected
    expected = count_reference_bpe_tokens(scores, text, byte_fallback)
    assert BpeCounter(scores, byte_fallback).count(text) == expected


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.dictionaries(
        st.text("ex▁]^", min_size=1, max_size=2), st.integers(-3, -1), min_size=1
    ),
    st.text("ex▁]^", max_size=14),
    st.booleans(),
)
def test_splitting_letters_from_punctuation_preserves_counts(
    scores, text, byte_fallback
):
    expected = len(build_reference_tokenizer(scores, byte_fallback).tokenize(text))
    assert UnigramCounter(scores, byte_fallback).count(text) == expected
    expected = count_reference_bpe_tokens(scores, text, byte_fallback)
    assert BpeCounter(scores, byte_fallback).count(text) == expected


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5), st.integers(-3, -1), min_size=12
    ),
    st.text("ab", min_size=8, max_size=30),
)
def test_bpe_handles_merges_that_tie_or_outrank_their_parts(scores, text):
    assert BpeCounter(scores, True).count(text) == count_reference_bpe_tokens(
        scores, text, True
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.text() | st.text("the rin \n=-.0é語", max_size=60))
def test_bpe_counts_match_sentencepiece(model, merge_counter, text):
    assert merge_counter.count(model.normalize(text)) == len(model.encode(text))


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5), st.integers(-3, -1), min_size=8
    ),
    st.lists(
        st.text("ab🌮", max_size=12)
        | st.text(
            "ab", min_size=MAX_SHORT_WORD_LENGTH - 2, max_size=MAX_SHORT_WORD_LENGTH + 9
        ),
        max_size=8,
    ),
    st.booleans(),
)
def test_counts_batched_texts_independently_regardless_of_length(
    scores, texts, byte_fallback
):
    scores = {"a": -3, "b": -2} | scores
    unigram = UnigramCounter(scores, byte_fallback)
    bpe = BpeCounter(scores, byte_fallback)
    words = unigram.words(texts)
    reference = build_reference_tokenizer(scores, byte_fallback)
    assert unigram.count_words(words).tolist() == [
        len(reference.tokenize(text)) for text in texts
    ]
    expected = [
        count_reference_bpe_tokens(scores, text, byte_fallback) for text in texts
    ]
    assert bpe.count_words(words).tolist() == expected


def test_repeated_characters_merge_left_to_right(model, merge_counter):
    for text in (
        f"{character * length}x" for character in " =-a" for length in range(70)
    ):
        assert merge_counter.count(model.normalize(text)) == len(model.encode(text))


def test_unigram_tie_break_prefers_longer_last_piece_over_fewer_tokens():
    scores = {"a": -1, "b": -1, "c": -9, "d": -1, "cd": -1, "abc": -2}
    assert UnigramCounter(scores, byte_fallback=False).count("abcd") == 3


def test_counter_class_matches_model_type(model_path, tmp_path):
    unigram_path = tmp_path / "unigram.model"
    unigram_path.write_bytes(Path(model_path).read_bytes() + UNIGRAM_MODEL_TYPE_BYTES)
    assert (get_counter_class(model_path), get_counter_class(str(unigram_path))) == (
        BpeCounter,
        UnigramCounter,
    )


def test_sample_corpus_matches_reference(spark, sample_dir, sample_rows, true_counts):
    expected = [
        (n, *true_counts(text))
        for n, text in sample_rows("documents", "doc_id", "text")
    ]
    assert sorted(token_counts(spark, sample_dir).collect()) == sorted(expected)


def test_handles_edge_case_rows(spark, model_path, true_counts):
    texts = [
        None,
        "",
        " ",
        "a   b\n\n",
        "</s>",
        "ꙮꙮ\U0010ffff\0",
        "ab" * 100_000,
        "same",
        "same",
    ]
    bpe_counts, unigram_counts = zip(*map(true_counts, texts))
    rows = [(None, text) for text in texts]
    documents = plain.table(spark, rows, clashing=["counts", "n_tokens"])
    actual = with_token_counts(documents, model_path)
    assert actual.columns == documents.columns
    assert tuple(row.n_tokens for row in actual.collect()) == bpe_counts
    actual = with_token_counts(documents, model_path, {"n_tokens": UnigramCounter})
    assert tuple(row.n_tokens for row in actual.collect()) == unigram_counts
    assert with_token_counts(documents.limit(0), model_path).collect() == []
