"""A calibrated quality classifier using kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random features for
large-scale kernel machines", 2007). This reduces training to a fixed-size linear system built from
per-partition sums, so every labelled document is used regardless of dataset size.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    crc32,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from searchtide.llm.arrays import (
    to_list_array,
    to_matrix,
    sum_lists,
    slice_by_text_bytes,
)
from searchtide.llm.frames import read_table
from searchtide.llm.words import TokenizedTexts
from searchtide.operators.lineage import stage, staging

# Byte classes whose relative frequencies are included in the text statistics.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "brackets": b"<>[]{}",
    "symbols": b"#$%&*+=@\\^_`|~",
}
_SHINGLE_WIDTHS = (1, 2, 5)
STATISTICS = (
    *(f"share_of_{byte_class}" for byte_class in _BYTE_CLASSES),
    "share_of_short_words",
    "share_of_long_words",
    "share_of_doubled_words",
    *(f"share_of_repeated_{width}_grams" for width in _SHINGLE_WIDTHS),
    "byte_entropy",
    "log_words",
    "log_word_length",
)

_NUM_FOLDS = 4
# For calibration, ridge scores are clipped to [-1, 2] and grouped into bins of width 1 / 200.
_STEPS, _LOWEST, _HIGHEST = 200, -1.0, 2.0
_ROWS_PER_BATCH = 2048
_MATRIX_ROW_SCHEMA = "line long, sums array<double>"


def text_statistics(text: Column | str) -> Column:
    """Compute `STATISTICS` over the full text, with a square-root transform on the ratios.

    All values are 0 for null or empty text.
    """

    @arrow_udf("array<double>")
    def compute_text_statistics(texts: pa.Array) -> pa.Array:
        rows = np.concatenate(
            [
                _compute_statistics(texts[row_slice])
                for row_slice in slice_by_text_bytes(texts)
            ]
        )
        return to_list_array(rows.ravel(), np.arange(len(rows) + 1) * len(STATISTICS))

    return compute_text_statistics(text)


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map that approximates a Gaussian kernel, with a bias term appended."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, num_features: int, seed: int
    ) -> FourierFeatures:
        """Sample `num_features` features for a kernel with the given per-statistic bandwidths."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), num_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        features = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(features))])

    def blocks(self, statistics: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield `(row_slice, features)` for a column of statistics, in batches of bounded size."""
        rows = to_matrix(statistics, len(self.frequencies))
        for start in range(0, max(len(rows), 1), _ROWS_PER_BATCH):
            row_slice = slice(start, start + _ROWS_PER_BATCH)
            yield row_slice, self(rows[row_slice])

    def combine(self, statistics: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row's features with `weights`."""
        return np.concatenate([block @ weights for _, block in self.blocks(statistics)])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and an isotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Predict the probability (0 to 1) that a text is high quality from `text_statistics`."""

        @arrow_udf("double")
        def score_texts(rows: pa.Array) -> pa.Array:
            scores = self.features.combine(rows, self.weights)
            return pa.array(np.interp(scores, self.ridge_scores, self.probabilities))

        return score_texts(statistics)


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    num_features: int = 384,
    bandwidth: float = 12.0,
    ridge: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to `statistics` (`doc_id`, `statistics`) and `labels` (`doc_id`, `quality`).

    Calibration uses only out-of-fold scores. Labels with a null id or value, or with no matching
    document, are ignored. Multiple labels for an id are averaged, and rows are deduplicated. With
    no labels, every score is 0.5; with a single class, every score equals that class. Other columns
    are ignored.

    Args:
        statistics: the `text_statistics` of the documents.
        labels: 1 for a high-quality document and 0 for a low-quality one.
        num_features: the number of random features.
        bandwidth: the kernel bandwidth, in standard deviations of each statistic.
        ridge: the L2 penalty on the weights.
        seed: the seed for sampling the random features.
    """
    mean_labels = labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
    labelled = (
        statistics.select("doc_id", "statistics").join(mean_labels, "doc_id").distinct()
    )
    # Assign duplicate texts to the same fold to prevent leakage during calibration.
    fold = pmod(xxhash64("statistics"), lit(_NUM_FOLDS)).alias("fold")
    with staging(statistics.sparkSession) as materialize:
        examples = materialize(labelled.select("statistics", "label", fold))
        features = FourierFeatures.draw(
            bandwidth * _compute_stddevs(examples), num_features, seed
        )
        fold_equations = _build_normal_equations(examples, features)
        total_equations = fold_equations.sum(axis=0)
        out_of_fold_weights = np.column_stack(
            [
                _solve_ridge(total_equations - held_out, ridge)
                for held_out in fold_equations
            ]
        )
        calibration_curve = fit_isotonic(
            _build_score_histogram(examples, features, out_of_fold_weights)
        )
    return QualityModel(
        features, _solve_ridge(total_equations, ridge), *calibration_curve
    )


def fit_isotonic(
    points: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to (x, y, weight) points by pooling adjacent violators."""
    pools: list[np.ndarray] = []
    for x, y, weight in sorted(points) or [(0.5, 0.5, 1)]:
        pool = np.array([x * weight, y * weight, weight], float)
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    x_sums, y_sums, weights = np.transpose(pools)
    return x_sums / weights, y_sums / weights


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Fit a model on the labelled documents and keep the rows that score at least `min_score`.

    Statistics are computed twice to avoid shuffling the texts. All columns pass through.
    """
    statistics = text_statistics("text")
    model = fit_quality_model(
        documents.select("doc_id", statistics.alias("statistics")), labels
    )
    return documents.filter(model.score(statistics) >= min_score)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the evaluation holdout set (one third of all ids)."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and classify every document using a model trained without the held-out labels."""
    documents = read_table(spark, sf_dir, "documents")
    statistics = stage(
        documents.select("doc_id", text_statistics("text").alias("statistics"))
    )
    model = fit_quality_model(
        statistics, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    scored = statistics.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score("statistics").alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    histograms = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        for text in encoded_texts
    ]
    byte_counts = np.reshape(histograms, (len(encoded_texts), 256))
    sizes = np.maximum(byte_counts.sum(axis=1), 1)
    byte_frequencies = byte_counts / sizes[:, None]
    ratios = [
        byte_counts[:, list(byte_class)].sum(axis=1) / sizes
        for byte_class in _BYTE_CLASSES.values()
    ]

    words = TokenizedTexts(texts)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return sum_lists(values, words.bounds) / np.maximum(words.counts, 1)

    repeats_previous = words.hashes == np.roll(words.hashes, 1)
    repeats_previous[words.bounds[:-1][words.counts > 0]] = False
    ratios += [
        average_over_words(words.lengths <= 3),
        average_over_words(words.lengths > 20),
        average_over_words(repeats_previous),
    ]
    for width in _SHINGLE_WIDTHS:
        num_shingles = np.maximum(words.counts - width + 1, words.counts > 0)
        ratios.append(
            (num_shingles - np.diff(words.shingle_sets(width)[1]))
            / np.maximum(num_shingles, 1)
        )

    entropy = -(
        byte_frequencies * np.log2(np.where(byte_counts, byte_frequencies, 1))
    ).sum(axis=1)
    log_lengths = np.log1p([words.counts, average_over_words(words.lengths)])
    return np.column_stack([*np.sqrt(ratios), entropy, *log_lengths])


def _compute_stddevs(examples: DataFrame) -> np.ndarray:
    """Compute each statistic's standard deviation, floored so rare features do not dominate."""
    stddevs = [stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS))]
    return np.array(
        [max(stddev or 0, 0.05) for stddev in examples.agg(*stddevs).first()]
    )


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Build each fold's augmented matrix [Z'Z | Z'y], summing per partition, then by matrix row."""
    num_features = len(features.phases) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_NUM_FOLDS, num_features, num_features + 1))
        for batch in batches:
            labels = batch["label"].to_numpy()
            folds = batch["fold"].to_numpy()
            for row_slice, block in features.blocks(batch["statistics"]):
                with_label = np.column_stack([block, labels[row_slice]])
                for fold in range(_NUM_FOLDS):
                    rows = with_label[folds[row_slice] == fold]
                    sums[fold] += (rows.T @ rows)[:-1]
        yield to_record_batch(sums)

    def merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((_NUM_FOLDS * num_features, num_features + 1))
        for batch in batches:
            np.add.at(
                sums,
                batch["line"].to_numpy(),
                to_matrix(batch["sums"], num_features + 1),
            )
        return sums.reshape(_NUM_FOLDS, num_features, num_features + 1)

    def to_record_batch(sums: np.ndarray) -> pa.RecordBatch:
        matrix = sums.reshape(-1, num_features + 1)
        nonzero_rows = np.flatnonzero(matrix.any(axis=1))
        row_values = to_list_array(
            matrix[nonzero_rows].ravel(),
            np.arange(len(nonzero_rows) + 1) * (num_features + 1),
        )
        return pa.record_batch({"line": nonzero_rows, "sums": row_values})

    partial_sums = examples.mapInArrow(
        compute_partial_sums, _MATRIX_ROW_SCHEMA
    ).repartition("line")
    totals = partial_sums.mapInArrow(
        lambda batches: iter([to_record_batch(merge_partial_sums(batches))]),
        _MATRIX_ROW_SCHEMA,
    )
    return merge_partial_sums(totals.toArrow().to_batches())


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _build_score_histogram(
    examples: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> list[tuple[float, float, float]]:
    """Return (score, mean label, example count) for each bin of the out-of-fold ridge scores."""

    @arrow_udf("double")
    def compute_score_bins(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores_by_fold = features.combine(statistics, out_of_fold_weights)
        scores = scores_by_fold[np.arange(len(folds)), folds.to_numpy()]
        return pa.array(np.round(np.clip(scores, _LOWEST, _HIGHEST) * _STEPS) / _STEPS)

    binned = examples.select(
        compute_score_bins("statistics", "fold").alias("step"), "label"
    )
    return [
        tuple(row)
        for row in binned.groupBy("step").agg(avg("label"), count("*")).collect()
    ]
