"""Count document tokens with a SentencePiece vocabulary, for token budgets and data mixing.

Tasks count with `piece_counters`, so no text is ever encoded or shuffled.
"""

import os
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from searchtide.llm.arrays import slice_by_text_bytes
from searchtide.llm.frames import pack, read_table, unpack
from searchtide.llm.piece_counters import BpeCounter, PieceCounter, UnigramCounter

DEFAULT_MODEL = "piece_bpe_32k.model"

# Larger batches have a lower proportion of distinct words to tokenize, but use more memory.
_BYTES_PER_BATCH = 1 << 22


def read_vocabulary(model: SentencePieceProcessor) -> tuple[dict[str, float], bool]:
    """Return the scores of all non-special pieces and whether the model has byte tokens."""
    ids = range(model.get_piece_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    regular_ids = [
        piece_id
        for piece_id in ids
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in regular_ids
    }
    return scores, any(map(model.is_byte, ids))


def get_counter_class(model_path: str) -> type[PieceCounter]:
    """Return the counter class matching the model's algorithm, unigram or BPE."""
    model = SentencePieceProcessor(model_file=model_path)
    # The model type is not exposed, but only unigram models support n-best encoding.
    try:
        model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return BpeCounter
    return UnigramCounter


def with_token_counts(
    documents: DataFrame,
    model_path: str,
    counters: Mapping[str, type[PieceCounter]] | None = None,
) -> DataFrame:
    """Add the token count of each document's full `text`.

    BOS and EOS tokens are not counted, and their literal forms are treated as plain text.
    User-defined symbols are treated as regular pieces. Null and empty texts have zero tokens. Rows
    are processed independently, without a shuffle. Other columns pass through unless an added
    column has the same name.

    Args:
        documents: rows with a `text` column.
        model_path: a local SentencePiece model providing the normalisation, pieces and scores.
        counters: a mapping of output column to counter class. All counters share one pass over the
            texts. Defaults to a single `n_tokens` column using `get_counter_class`.
    """
    counters = counters or {"n_tokens": get_counter_class(model_path)}
    # Workers cache broadcast values across tasks, so the counters' lookup tables are reused.
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        _Tokenizer(Path(model_path).read_bytes(), list(counters.values()))
    )
    column_names = list(counters)

    @arrow_udf(", ".join(f"{name} long" for name in column_names))
    def count_tokens(texts: pa.Array) -> pa.Array:
        chunks = slice_by_text_bytes(texts, size=_BYTES_PER_BATCH)
        counts = np.hstack(
            [broadcast_tokenizer.value.counts(texts[chunk]) for chunk in chunks]
        )
        return pa.StructArray.from_arrays(list(counts), column_names)

    with_counts = pack(documents, counts=count_tokens("text"))
    return unpack(with_counts.select("row", "counts.*"), *counters)


def token_counts(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count tokens per document, using `DEFAULT_MODEL` in `$TOKENIZER_DIR` by default.

    `n_unigram_tokens` is the length of the highest-scoring segmentation, and `n_tokens` is the
    length of the model's native encoding. They can differ only for BPE models.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    counters = {
        "n_tokens": get_counter_class(model_path),
        "n_unigram_tokens": UnigramCounter,
    }
    documents = read_table(spark, sf_dir, "documents")
    return with_token_counts(documents, model_path, counters).select(
        "doc_id", *counters
    )


class _Tokenizer:
    """A serialised SentencePiece model that lazily builds its counters on the worker."""

    def __init__(self, proto: bytes, counter_classes: list[type[PieceCounter]]) -> None:
        self._proto, self._kinds = proto, counter_classes

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return token counts with one row per counter and one column per text."""
        normalised = [self._model.normalize(text or "") for text in texts.to_pylist()]
        words = self._counters[0].words(normalised)
        return np.array([counter.count_words(words) for counter in self._counters])

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._proto)

    @cached_property
    def _counters(self) -> list[PieceCounter]:
        vocabulary = read_vocabulary(self._model)
        return [counter_class(*vocabulary) for counter_class in self._kinds]
