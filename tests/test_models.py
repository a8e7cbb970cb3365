"""Test that the models beat simple baselines on held-out data without data leakage."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from searchtide.marts.intent import SCORE_COLUMNS
from searchtide.marts.searches import read_searches
from searchtide.models.conversion import (
    predict_later_conversions,
    search_conversion_model,
)
from searchtide.models.forecast import forecast_volume, search_volume_forecast
from searchtide.models.intent_scores import term_score_model
from searchtide.models.related_terms import learn_related_terms, related_terms_model
from tests.made_up import NOON, search, write_tables
from tests.support import connect, query_expected_rows

SCORES = list(SCORE_COLUMNS)
MARCH = date(2024, 3, 1)
FORECAST_START = date(2024, 3, 18)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_term_score_model_halves_mse_of_mean_baseline(spark, folder):
    scores = connect(folder).sql("FROM term_scores").df().dropna()
    terms = scores.groupby(scores.search_term.str.lower())
    means = terms[SCORES].mean()
    is_test = terms.loaded_at.min() >= pd.Timestamp(MARCH)

    predictions = term_score_model(spark, folder).toPandas().set_index("search_term")
    test_predictions = predictions[predictions.term_set == "test"]
    assert sorted(test_predictions.index) == sorted(means[is_test].index)
    model_mse = ((test_predictions[SCORES] - means[is_test]) ** 2).to_numpy().mean()
    baseline_mse = ((means[~is_test].mean() - means[is_test]) ** 2).to_numpy().mean()
    assert model_mse <= 0.5 * baseline_mse

    searched_terms = {
        row["search_term"]
        for row in query_expected_rows(folder, "search_volume_bucket")
    } - {None}
    unscored = predictions[predictions.term_set == "unscored"]
    assert sorted(unscored.index) == sorted(searched_terms - set(means.index))
    assert ((predictions[SCORES] >= 0) & (predictions[SCORES] <= 1)).all(axis=None)


def test_term_score_model_generalises_to_misspellings_without_leakage(spark, tmp_path):
    def make_term_score(term, vertical, loaded_at=NOON):
        scores = dict.fromkeys(SCORES, 0.0) | {vertical: 1.0}
        return {"search_term": term, "loaded_at": loaded_at, **scores}

    folder = write_tables(
        tmp_path,
        search_facts=[
            search(search_term=term) for term in ("large kibbel", "", "\n", "🌮" * 5000)
        ],
        term_scores=[
            *(
                make_term_score(f"{size} kibble", "pet_score")
                for size in ("large", "small")
            ),
            *(
                make_term_score(f"{size} lager", "alcohol_score")
                for size in ("large", "small")
            ),
            make_term_score("cold lager", "grocery_score", datetime(2024, 3, 1)),
        ],
    )
    predictions = {
        row.search_term: row for row in term_score_model(spark, folder).collect()
    }
    assert len(predictions) == 5
    assert predictions["large kibbel"].pet_score > 0.9
    assert predictions["cold lager"].grocery_score == 0
    assert predictions[""].pet_score == pytest.approx(0.5)


def test_conversion_model_meets_auc_and_calibration_thresholds(spark, folder):
    rows = search_conversion_model(spark, folder).toPandas()
    positives = rows.converted.sum()
    negatives = (1 - rows.converted).sum()
    rank_sum = rows.probability.rank()[rows.converted == 1].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.63
    assert rows.probability.mean() == pytest.approx(rows.converted.mean(), abs=0.03)


def test_conversion_model_scores_all_held_out_searches_without_label_leakage(
    spark, awkward_dir
):
    searches_df = read_searches(spark, awkward_dir)
    outcome_columns = [
        name for name in searches_df.columns if "clicked" in name or "converted" in name
    ]
    masked_df = searches_df.withColumns(
        {name: when(col("dte") < MARCH, col(name)) for name in outcome_columns}
    )
    rows = sorted(
        predict_later_conversions(searches_df, MARCH).drop("converted").collect()
    )
    masked_rows = sorted(
        predict_later_conversions(masked_df, MARCH).drop("converted").collect()
    )
    expected = query_expected_rows(awkward_dir, "search_base", f"dte >= '{MARCH}'")
    assert [row.search_event_id for row in rows] == sorted(
        row["search_event_id"] for row in expected
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    assert [row.probability for row in rows] == pytest.approx(
        [row.probability for row in masked_rows]
    )


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    sessions = query_expected_rows(
        folder,
        "search_base",
        "search_id IS NOT NULL",
        "DISTINCT region_name, dte, search_id",
    )
    volume = Counter((row["region_name"], row["dte"]) for row in sessions)
    rows = search_volume_forecast(spark, folder).collect()
    assert (
        len({row[:2] for row in rows})
        == len(rows)
        == 14 * len({key[0] for key in volume})
    )
    assert all(row.actual_sessions == volume[row[:2]] for row in rows)

    def predict_seasonal_naive(row):
        weeks_back = (row.dte - FORECAST_START).days // 7 + 1
        return volume[row.region_name, row.dte - timedelta(weeks=weeks_back)]

    model_error = sum(abs(row.forecast_sessions - row.actual_sessions) for row in rows)
    assert model_error < sum(
        abs(predict_seasonal_naive(row) - row.actual_sessions) for row in rows
    )


def test_forecast_on_sparse_history_is_valid_and_ignores_future_data(
    spark, awkward_dir
):
    def collect_forecasts(df):
        rows = forecast_volume(df, FORECAST_START).collect()
        return {row[:2]: row.forecast_sessions for row in rows}

    searches_df = read_searches(spark, awkward_dir)
    forecasts = collect_forecasts(searches_df)
    assert len(forecasts) == 3 * 14
    assert all(math.isfinite(value) and value >= 0 for value in forecasts.values())
    assert forecasts == pytest.approx(
        collect_forecasts(searches_df.where(col("dte") < FORECAST_START))
    )


def test_forecast_uses_oldest_days_of_long_history(spark):
    def sum_forecasts(df):
        return (
            forecast_volume(df, FORECAST_START)
            .agg(F.sum("forecast_sessions"))
            .first()[0]
        )

    searches_df = spark.range(1, 301).selectExpr(
        "id AS age",
        "'North' AS region_name",
        f"date_sub('{FORECAST_START}', int(id)) AS dte",
        "explode(sequence(1, if(id > 200, 40, 50))) AS search_id",
    )
    assert sum_forecasts(searches_df.where("age <= 200")) == pytest.approx(14 * 50)
    assert sum_forecasts(searches_df) > 14 * 51


def test_high_confidence_pairs_recur_in_held_out_sessions(spark, data_root):
    folder = str(data_root / "sf0.1")
    pairs = learn_related_terms(
        read_searches(spark, folder).where("dte < '2024-02-01'")
    ).collect()
    holdout_filter = "search_event_start_ts >= '2024-02-01'"
    reformulations = query_expected_rows(
        folder, "term_reformulations", search_facts=holdout_filter
    )
    holdout_pairs = {
        frozenset((row["from_term"], row["to_term"])) for row in reformulations
    }

    def get_recurrence_rate(rows):
        return sum(
            frozenset((row.term, row.other)) in holdout_pairs for row in rows
        ) / len(rows)

    high_confidence_rate = get_recurrence_rate(
        [row for row in pairs if row.confidence >= 0.9]
    )
    assert high_confidence_rate > 3 * get_recurrence_rate(
        [row for row in pairs if row.confidence < 0.5]
    )


def test_related_terms_model_recovers_injected_pairs_without_popularity_bias(
    spark, tmp_path
):
    rng = random.Random(5)
    unrelated_terms = ["pizza"] * 20 + [f"{rng.getrandbits(40):x}" for _ in range(60)]
    sessions = [(f"device {i}", rng.sample(unrelated_terms, 2)) for i in range(1500)]
    injected_pairs = [(f"pop {i}", f"{i}-fizz") for i in range(9)]
    sessions += [(f"thirsty {i}", pair) for i, pair in enumerate(injected_pairs * 10)]
    sessions += [("thirsty 0", ["pop 0", "pizza"])] * 50
    facts = [
        search(
            device_id=device,
            session_id=str(i),
            search_event_id=step,
            search_term=term,
            num_results_on_submission=0 if term.startswith("pop") else 5,
        )
        for i, (device, terms) in enumerate(sessions)
        for step, term in enumerate(terms)
    ]
    result_df = related_terms_model(spark, write_tables(tmp_path, search_facts=facts))
    assert (
        sorted(result_df.select("search_term", "substitute_term").collect())
        == injected_pairs
    )
