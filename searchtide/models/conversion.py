"""Predict search conversion probability from features available when results are shown."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from searchtide.functions.dates import date_literal
from searchtide.functions.funnel import CONVERTED
from searchtide.marts.searches import read_searches
from searchtide.operators.combine import aggregate
from searchtide.operators.lineage import checkpoint
from searchtide.operators.lookup import lookup
from searchtide.rules import DEFAULT_RULES, Rules

_CATEGORICAL_FEATURES = {
    "type_feature": "search_type",
    "platform_feature": "platform",
    "origin_feature": "origin",
    "guest_feature": "is_user_id_null",
    "results_feature": "sign(num_store_results) * length(CAST(num_store_results AS string))",
}
_NUM_HASHED_FEATURES = 1 << 13
_NUM_FOLDS = 5
# Pseudo-count of searches used to smooth a term's conversion rate towards the base rate.
_PRIOR_SEARCHES = 40
# Quantisation step for lifts, so that any number of searches aggregates to few weighted examples.
_LIFT_STEP = 0.05
# The precision of the Gaussian prior on each coefficient.
_PRIOR_PRECISION = 2.0


@dataclass(frozen=True)
class ConversionModel:
    """Logistic regression on search type, platform, origin, guest status, result count and term.

    Term cardinality is too high for one coefficient each, so terms are target-encoded as lift over
    the base rate in a distributed lookup table. Training rows use out-of-fold lifts, with folds
    assigned by date, to prevent target leakage.

    Attributes:
        base_rate: the smoothed conversion rate of the training searches.
        term_lifts: log(term rate / base rate) per term, overall and with each fold held out.
        regression: the fitted pipeline, or None unless the training data contains both classes.
    """

    base_rate: float
    term_lifts: DataFrame
    regression: PipelineModel | None

    @classmethod
    def train(cls, searches: DataFrame) -> ConversionModel:
        """Fit the model to normalised searches."""
        labelled = searches.selectExpr(
            "*",
            f"if({CONVERTED}, 1, 0) AS label",
            f"pmod(unix_date(dte), {_NUM_FOLDS}) AS fold",
        )
        features = [*_CATEGORICAL_FEATURES, "term_feature"]
        counts = checkpoint(
            aggregate(
                _with_categorical_features(labelled),
                [*_CATEGORICAL_FEATURES, "search_term", "fold", "label"],
                {"searches": "count(*)"},
            )
        )
        num_searches, num_conversions = counts.selectExpr(
            _search_count_expr("true"), _search_count_expr("label = 1")
        ).first()
        base_rate = (num_conversions + 0.5) / (num_searches + 1)
        out_of_fold = {
            f"lift_{fold}": _log_lift_expr(f"fold != {fold}", base_rate)
            for fold in range(_NUM_FOLDS)
        }
        lifts = checkpoint(
            aggregate(
                counts,
                ["search_term"],
                {"lift": _log_lift_expr("true", base_rate), **out_of_fold},
            )
        )
        if num_conversions in (0, num_searches):
            return cls(base_rate, lifts, None)

        encoded = lookup(counts, lifts, ["search_term"]).selectExpr(
            "*", f"coalesce(array({', '.join(out_of_fold)})[fold], 0) AS term_feature"
        )
        training_data = aggregate(
            encoded, [*features, "label"], {"searches": "sum(searches)"}
        )
        stages = [
            FeatureHasher(
                inputCols=features,
                outputCol="features",
                numFeatures=_NUM_HASHED_FEATURES,
            ),
            LogisticRegression(
                weightCol="searches",
                regParam=_PRIOR_PRECISION / num_searches,
                standardization=False,
                tol=1e-4,
            ),
        ]
        return cls(
            base_rate, lifts, Pipeline(stages=stages).fit(checkpoint(training_data))
        )

    def predict(self, searches: DataFrame) -> DataFrame:
        """Add each search's conversion `probability`. Unseen values are treated as average."""
        if self.regression is None:
            return searches.withColumn("probability", lit(self.base_rate))
        encoded = lookup(
            searches, self.term_lifts.select("search_term", "lift"), ["search_term"]
        )
        model_input = _with_categorical_features(encoded).selectExpr(
            "*", "coalesce(lift, 0) AS term_feature"
        )
        scored = self.regression.transform(model_input)
        probability = vector_to_array(col("probability"))[1]
        return scored.select(*searches.columns, probability.alias("probability"))


def predict_later_conversions(searches: DataFrame, trained_before: date) -> DataFrame:
    """Train on searches before `trained_before`; return labels and probabilities for the rest."""
    is_training = f"dte < {date_literal(trained_before)}"
    model = ConversionModel.train(searches.filter(is_training))
    return model.predict(searches.filter(f"NOT {is_training}")).selectExpr(
        "search_event_id", "dte", f"if({CONVERTED}, 1, 0) AS converted", "probability"
    )


def search_conversion_model(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    trained_before: date = date(2024, 3, 1),
) -> DataFrame:
    """Return predicted and actual conversion for held-out searches."""
    return predict_later_conversions(
        read_searches(spark, data_dir, rules), trained_before
    )


def _search_count_expr(condition: str) -> str:
    return f"coalesce(sum(searches) FILTER (WHERE {condition}), 0)"


def _log_lift_expr(condition: str, base_rate: float) -> str:
    conversions = f"{_search_count_expr(f'{condition} AND label = 1')} + {_PRIOR_SEARCHES * base_rate}D"
    expected = f"({_search_count_expr(condition)} + {_PRIOR_SEARCHES}) * {base_rate}D"
    return f"rint(ln(({conversions}) / ({expected})) / {_LIFT_STEP}D) * {_LIFT_STEP}D"


def _with_categorical_features(searches: DataFrame) -> DataFrame:
    return searches.selectExpr(
        "*",
        *(
            f"CAST({sql} AS string) AS {name}"
            for name, sql in _CATEGORICAL_FEATURES.items()
        ),
    )
