"""Predict intent scores from text for the many search terms that are unscored.

Words and character n-grams are the features (the `clue` column). Each contributes the mean scores
of the training terms that contain it, with low-variance features ("lager") weighted above
high-variance ones ("large"). The n-grams handle misspelled and truncated words. Training is a
single aggregation and the model is a table, so neither limits the vocabulary size.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from searchtide.functions.dates import timestamp_literal
from searchtide.functions.text import character_ngrams, words
from searchtide.marts.intent import SCORE_COLUMNS, key_scores_by_term
from searchtide.marts.searches import normalise_searches
from searchtide.operators.combine import aggregate
from searchtide.operators.lineage import checkpoint
from searchtide.operators.lookup import lookup
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sources.tables import Sources

_NGRAM_SIZE = 4
# Divided by a feature's term count and added to its variance, to down-weight rare features.
_PRIOR_VARIANCE = 0.1
# Inverse-variance weighting exponent: weight = variance ** -_SHARPNESS.
_SHARPNESS = 3
# Fallback for an empty model: an item score of 0.5 and a uniform distribution over verticals.
_DEFAULT_SCORES = dict.fromkeys(SCORE_COLUMNS, 1 / (len(SCORE_COLUMNS) - 1)) | {
    "item_score": 0.5
}


def average_scores(scores: DataFrame) -> DataFrame:
    """Return each term's mean scores and earliest load time over its complete, valid rows."""
    is_valid = " AND ".join(f"{name} BETWEEN 0 AND 1" for name in SCORE_COLUMNS)
    means = {name: f"avg({name})" for name in SCORE_COLUMNS}
    return aggregate(
        key_scores_by_term(scores).filter(is_valid),
        ["search_term"],
        {**means, "first_loaded_at": "min(loaded_at)"},
    )


def train_intent_model(terms: DataFrame) -> DataFrame:
    """Build the model table from scored `terms`: a mean and weight per feature and score."""
    aggregations = {}
    for name in SCORE_COLUMNS:
        variance = f"var_pop({name}) + {_PRIOR_VARIANCE} / count(*)"
        aggregations |= {
            name: f"avg({name})",
            f"{name}_weight": f"pow({variance}, -{_SHARPNESS})",
        }
    return checkpoint(aggregate(_with_term_features(terms), ["clue"], aggregations))


def predict_scores(terms: DataFrame, model: DataFrame) -> DataFrame:
    """Add the seven predicted scores to a DataFrame with a `search_term` column.

    Features reference their row by a surrogate key to avoid copying long text to each feature row.
    """
    indexed_terms = checkpoint(
        terms.selectExpr("*", "monotonically_increasing_id() AS term_number")
    )
    prediction_exprs = {
        name: f"least(coalesce(sum({name} * {name}_weight) / sum({name}_weight), {default}D), 1)"
        for name, default in _DEFAULT_SCORES.items()
    }
    feature_scores = lookup(
        _with_term_features(indexed_terms).select("term_number", "clue"),
        model,
        ["clue"],
    )
    scores = aggregate(feature_scores, ["term_number"], prediction_exprs)
    return indexed_terms.join(scores, "term_number").drop("term_number")


def score_new_terms(
    searches: DataFrame, scores: DataFrame, trained_before: datetime
) -> DataFrame:
    """Train on terms first scored before `trained_before` and predict scores for the rest.

    `term_set` is 'test' for terms scored later, whose predictions can be evaluated, and
    'unscored' for searched terms without valid scores.
    """
    scored = checkpoint(average_scores(scores))
    is_training = f"first_loaded_at < {timestamp_literal(trained_before)}"
    test = scored.filter(f"NOT {is_training}").selectExpr(
        "search_term", "'test' AS term_set"
    )
    unscored = (
        searches.filter("search_term IS NOT NULL")
        .selectExpr("search_term", "'unscored' AS term_set")
        .distinct()
        .join(scored, "search_term", "left_anti")
    )
    return predict_scores(
        test.unionByName(unscored), train_intent_model(scored.filter(is_training))
    )


def term_score_model(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    trained_before: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Predict intent scores for unscored search terms and held-out scored terms."""
    sources = Sources.from_folder(spark, data_dir)
    searches = normalise_searches(sources["search_facts"], rules)
    return score_new_terms(searches, sources["term_scores"], trained_before)


def _with_term_features(terms: DataFrame) -> DataFrame:
    """Explode terms into features, plus an empty-string feature that carries the global means."""
    whole_words = f"transform({words('search_term')}, word -> concat(' ', word, ' '))"
    features = (
        f"array_union({character_ngrams('search_term', _NGRAM_SIZE)}, {whole_words})"
    )
    return terms.selectExpr("*", f"explode(array_append({features}, '')) AS clue")
