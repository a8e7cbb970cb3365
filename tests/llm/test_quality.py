"""Tests the quality classifier's components against closed forms, and its held-out accuracy."""

import zlib
from random import Random

import numpy as np
import pytest

from searchtide.llm.quality import (
    STATISTICS,
    FourierFeatures,
    drop_low_quality,
    fit_isotonic,
    fit_quality_model,
    quality_scores,
    text_statistics,
)
from tests.llm import plain

LABELS_SCHEMA = "doc_id long, quality int"


def compute_statistics(spark, rows):
    return plain.table(spark, rows).select(
        "doc_id", text_statistics("text").alias("statistics")
    )


def collect_sorted_statistics(spark, rows):
    return np.array(
        [row.statistics for row in sorted(compute_statistics(spark, rows).collect())]
    )


def test_held_out_accuracy_without_label_leakage(
    spark, sample_dir, sample_rows, tmp_path
):
    scored_by_id = {
        row.doc_id: row for row in quality_scores(spark, sample_dir).collect()
    }
    assert len(scored_by_id) == len(sample_rows("documents", "doc_id"))
    for doc_id, row in scored_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = sample_rows("labels", "doc_id", "quality")
    for class_label in (0, 1):
        class_rows = [
            scored_by_id[doc_id] for doc_id, label in labels if label == class_label
        ]
        predictions = [row.predicted for row in class_rows if row.held_out]
        assert predictions.count(class_label) >= 0.9 * len(predictions) > 0

    flipped_labels = [
        (doc_id, label ^ scored_by_id[doc_id].held_out) for doc_id, label in labels
    ]
    spark.createDataFrame(flipped_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    for row in quality_scores(spark, str(tmp_path)).collect():
        assert row.score == pytest.approx(scored_by_id[row.doc_id].score, abs=1e-6)


def test_statistics_handle_edge_case_and_very_long_texts(spark):
    texts = [None, "", "Aa aa\nb!", "x " * 500_000 + "Y" * 1_000_000]
    rows = [
        dict(zip(STATISTICS, row))
        for row in collect_sorted_statistics(spark, enumerate(texts))
    ]
    assert set(rows[0].values()) == set(rows[1].values()) == {0}
    expected_shares = {
        "upper_case": 1 / 8,
        "exclamations": 1 / 8,
        "doubled_words": 1 / 3,
        "short_words": 1,
    }
    for name, share in expected_shares.items():
        assert rows[2][f"share_of_{name}"] ** 2 == pytest.approx(share)
    assert rows[3]["share_of_upper_case"] ** 2 == pytest.approx(0.5)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(6, 3))
    features = FourierFeatures.draw(np.full(3, 2.0), 20_000, seed=0)(points)[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_fit_pools_adjacent_violators():
    scores, means = fit_isotonic([(0, 0.0, 1), (1, 1.0, 1), (2, 0.0, 3), (3, 1.0, 2)])
    assert (scores.tolist(), means.tolist()) == ([0, 1.75, 3], [0, 0.25, 1])


def test_aggregated_normal_equations_match_closed_form_ridge_fit(spark):
    rng = Random(0)
    rows = [
        (n, plain.prose(rng, 5 + n) if n % 2 else "SPAM!! " * (n + 1))
        for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(50)]
    invalid_labels = [(None, 1), (55, None), (99, 0)]
    labels_df = plain.table(
        spark, labels * 2 + invalid_labels, LABELS_SCHEMA, ["label"]
    )
    model = fit_quality_model(
        compute_statistics(spark, rows + rows[:9]), labels_df, 32, ridge=0.1
    )
    features = model.features(collect_sorted_statistics(spark, rows[:50]))
    expected = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(33), features.T @ (np.arange(50) % 2)
    )
    assert model.weights == pytest.approx(expected, abs=1e-8)

    documents = plain.table(
        spark, [*rows, (None, rows[31][1])], clashing=["statistics", "score"]
    )
    filtered = drop_low_quality(documents, labels_df)
    assert filtered.columns == documents.columns
    assert {row.doc_id for row in filtered.collect()} == {None, *range(1, 60, 2)}


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    statistics = compute_statistics(spark, [(1, "some text"), (2, None), (3, "")])
    model = fit_quality_model(statistics, plain.table(spark, labels, LABELS_SCHEMA))
    assert statistics.select(model.score("statistics")).collect() == [(score,)] * 3


def test_handles_empty_input(spark):
    labels = plain.table(spark, [(1, 1)], LABELS_SCHEMA)
    assert drop_low_quality(plain.table(spark, []), labels).collect() == []
