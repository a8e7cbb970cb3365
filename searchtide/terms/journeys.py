"""In-session search term transitions and their conversion rates."""

from pyspark.sql import DataFrame, SparkSession

from searchtide.functions.funnel import CONVERTED
from searchtide.marts.searches import read_searches
from searchtide.operators.combine import aggregate, union_all
from searchtide.operators.lineage import checkpoint
from searchtide.operators.lookup import fits_broadcast, lookup
from searchtide.operators.sequence import with_previous
from searchtide.rules import DEFAULT_RULES, Rules

_SESSION_KEY = ["device_id", "session_id"]
_STEP_ORDER = ["search_event_start_ts", "search_event_id"]


def session_steps(searches: DataFrame) -> DataFrame:
    """Return one row per distinct search in a session, along with the previous search.

    `step` and `previous` are structs of `term` and `converted`; `previous` is null for a first step.
    """
    dedup_keys = [*_SESSION_KEY, *_STEP_ORDER, "search_term"]
    steps = aggregate(
        searches.dropna(subset=dedup_keys),
        dedup_keys,
        {"converted": f"count_if({CONVERTED}) > 0"},
    ).selectExpr(
        *_SESSION_KEY, *_STEP_ORDER, "struct(search_term AS term, converted) AS step"
    )
    return with_previous(steps, _SESSION_KEY, _STEP_ORDER, "step")


def count_reformulations(steps: DataFrame) -> DataFrame:
    """Count transitions between each pair of different terms, and how many of them convert."""
    reformulations = steps.filter("previous.term != step.term").selectExpr(
        "previous.term AS from_term", "step.term AS to_term", "step.converted"
    )
    return aggregate(
        reformulations,
        ["from_term", "to_term"],
        {"transitions": "count(*)", "converted_transitions": "count_if(converted)"},
    )


def estimate_eventual_conversion(steps: DataFrame, horizon: int = 10) -> DataFrame:
    """Estimate each term's conversion probability within `horizon` searches using a Markov chain.

    A step converts, ends the session or transitions to another term. Each iteration over the
    transition counts extends the lookahead by one search.
    """
    transitions = checkpoint(
        aggregate(
            steps.selectExpr(
                "if(previous.converted, NULL, previous.term) AS origin", "step.*"
            ),
            ["origin", "term"],
            {"moves": "count(*)", "conversions": "count_if(converted)"},
        )
    )
    edges = transitions.filter("origin IS NOT NULL").select("origin", "term", "moves")
    count_aggs = {"step_count": "sum(step_count)", "conversions": "sum(conversions)"}
    terms = checkpoint(
        aggregate(
            transitions.withColumnRenamed("moves", "step_count"),
            ["term"],
            {**count_aggs, "chance": "sum(conversions) / sum(step_count)"},
        )
    )
    can_broadcast = fits_broadcast(terms.select("term", "chance"))
    probability_expr = (
        "(sum(conversions) + coalesce(sum(later_conversions), 0)) / sum(step_count)"
    )
    estimates = terms
    for _ in range(horizon - 1):
        joined = lookup(
            edges, estimates.select("term", "chance"), ["term"], small=can_broadcast
        )
        contributions = joined.selectExpr(
            "origin AS term", "moves * chance AS later_conversions"
        )
        estimates = checkpoint(
            aggregate(
                union_all([terms, contributions]),
                ["term"],
                {**count_aggs, "chance": probability_expr},
            )
        )
    return estimates.selectExpr(
        "term AS search_term",
        "step_count",
        "conversions / step_count AS direct_rate",
        "chance AS eventual_rate",
    )


def term_reformulations(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count in-session query reformulations and their conversions.

    Returns one row per pair of different terms that were searched consecutively.
    """
    return count_reformulations(session_steps(read_searches(spark, data_dir, rules)))


def term_eventual_conversion(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each term's conversion rate including subsequent searches.

    Returns one row per term, with its direct conversion rate and its rate within ten searches.
    """
    return estimate_eventual_conversion(
        session_steps(read_searches(spark, data_dir, rules))
    )
