"""Classify search term intent from term scores."""

from pyspark.sql import DataFrame, SparkSession

from searchtide.functions.bits import BitSet
from searchtide.marts.searches import normalise_searches
from searchtide.operators.combine import aggregate
from searchtide.operators.lineage import checkpoint
from searchtide.operators.lookup import lookup
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sources.tables import Sources

# Score column for each vertical other than restaurants ("rx").
VERTICAL_SCORES = {
    "conv": "convenience_score",
    "groc": "grocery_score",
    "alc": "alcohol_score",
    "pet": "pet_score",
    "other_vertical": "other_vertical_score",
}
SCORE_COLUMNS = ("item_score", "rx_score", *VERTICAL_SCORES.values())

_FLAG_BY_INTENT = {
    intent: f"is_{intent}_intention" for intent in ("rx", "non_rx", *VERTICAL_SCORES)
}

# Default flag values for terms without scores.
UNSCORED_FLAGS = {
    "item_store_intention": "store",
    **dict.fromkeys(_FLAG_BY_INTENT.values(), 0),
}
FLAG_COLUMNS = tuple(UNSCORED_FLAGS)

_INTENT_CONDITIONS = {
    "item": "item_store_intention = 'item'",
    "store": "item_store_intention = 'store'",
    **{intent: f"{flag} = 1" for intent, flag in _FLAG_BY_INTENT.items()},
}
INTENTS = BitSet(_INTENT_CONDITIONS)


def key_scores_by_term(scores: DataFrame) -> DataFrame:
    """Return score rows with `search_term` as a join key: lower-cased, but not trimmed."""
    return scores.filter("search_term IS NOT NULL").selectExpr(
        "lower(search_term) AS search_term", *SCORE_COLUMNS, "loaded_at"
    )


def flag_scores(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute intent flags for each score row. A null score never meets its threshold."""
    threshold = f"{rules.vertical_threshold!r}D"
    conditions = {
        "rx": f"rx_score > {threshold}",
        "non_rx": f"1 - rx_score >= {threshold}",
        **{
            intent: f"{score} >= {threshold}"
            for intent, score in VERTICAL_SCORES.items()
        },
    }
    return key_scores_by_term(scores).selectExpr(
        "search_term",
        f"if(item_score > {rules.item_threshold!r}D, 'item', 'store') AS item_store_intention",
        *(
            f"if({cond}, 1, 0) AS {_FLAG_BY_INTENT[intent]}"
            for intent, cond in conditions.items()
        ),
    )


def flag_terms(
    terms: DataFrame, scores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join intent flags to distinct terms, returning one row per term and distinct flag set."""
    flag_sets = flag_scores(scores, rules).distinct()
    return terms.join(flag_sets, "search_term", "left").fillna(UNSCORED_FLAGS)


def with_intents(
    searches: DataFrame, scores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add `intents`, a bitmask of the `INTENTS` set by any score row for the search's term.

    Unlike a direct join to the flags, this never duplicates search rows.
    """
    aggregations = {"intents": f"bit_or({INTENTS.pack(_INTENT_CONDITIONS)})"}
    term_intents = checkpoint(
        aggregate(flag_scores(scores, rules), ["search_term"], aggregations)
    )
    return lookup(searches, term_intents, ["search_term"]).fillna(
        {"intents": INTENTS.bits["store"]}
    )


def term_intent_flags(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each searched term by item or store intent and by vertical.

    Returns one row per term and distinct flag set. Unscored terms get store intent and no vertical.
    """
    sources = Sources.from_folder(spark, data_dir)
    terms = (
        normalise_searches(sources["search_facts"], rules)
        .select("search_term")
        .distinct()
    )
    return flag_terms(terms, sources["term_scores"], rules)
