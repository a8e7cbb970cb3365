"""Learn which search terms share an intent from transitions within sessions.

Consecutive terms may be a query reformulation or two unrelated searches. To distinguish them, the
transitions are also randomly re-paired as negative samples (*decoys*). Observed and decoy pairs are
binned the same way, by how far their count exceeds chance and by spelling similarity. The relative
excess of observed pairs over decoys in a bin is the confidence that its pairs are related (the
target-decoy method of Elias and Gygi, 2007). No assumption is made about which bins matter.
"""

from pyspark.sql import DataFrame, SparkSession

from searchtide.functions.funnel import ALL_SESSIONS, NO_RESULTS
from searchtide.functions.text import character_ngrams
from searchtide.marts.searches import count_sessions, read_searches
from searchtide.operators.combine import aggregate, top_per_group
from searchtide.operators.lineage import checkpoint
from searchtide.operators.lookup import lookup
from searchtide.operators.sequence import with_previous_in_slices
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.terms.journeys import session_steps

_NUM_BINS = 5


def learn_related_terms(searches: DataFrame) -> DataFrame:
    """Return consecutively searched pairs (`term`, `other`) with `devices` and `confidence`.

    Each pair appears once. Devices count once per pair, so one high-volume client cannot dominate.
    """
    pairs = checkpoint(
        _count_pairs(_add_negative_samples(_get_term_transitions(searches)))
    )
    binned = checkpoint(_with_similarity_bin(_with_llr_bin(pairs)))
    bin_keys = ["surprise", "likeness"]
    confidence = (
        "greatest(1 - (count_if(is_decoy) + 0.5D) / (count_if(NOT is_decoy) + 1), 0)"
    )
    bin_confidence = checkpoint(aggregate(binned, bin_keys, {"confidence": confidence}))
    return lookup(binned.filter("NOT is_decoy"), bin_confidence, bin_keys).drop(
        "is_decoy", *bin_keys
    )


def suggest_substitutes(
    searches: DataFrame, related: DataFrame, top_n: int = 3, min_confidence: float = 0.7
) -> DataFrame:
    """Suggest up to `top_n` related terms for each term with zero-result sessions.

    Substitutes must return results in most sessions, and are ranked by confidence times hit rate.
    """
    session_counts = checkpoint(
        count_sessions(
            searches, ["search_term"], {**ALL_SESSIONS, "null_sessions": NO_RESULTS}
        )
    )
    zero_result_terms = session_counts.filter("null_sessions > 0")
    substitutes = session_counts.filter(
        "2 * null_sessions < search_sessions"
    ).selectExpr(
        "search_term AS substitute_term",
        "1 - (null_sessions + 0.5D) / (search_sessions + 1) AS substitute_found_rate",
    )
    pairs = related.filter(f"confidence >= {min_confidence}").selectExpr(
        "stack(2, term, other, other, term) AS (search_term, substitute_term)",
        "devices AS shared_devices",
        "confidence",
    )
    candidates = lookup(pairs, zero_result_terms, ["search_term"], "inner")
    candidates = lookup(
        candidates, substitutes, ["substitute_term"], "inner", skew_of=pairs
    )
    order_by = (
        "confidence * substitute_found_rate DESC, shared_devices DESC, substitute_term"
    )
    return top_per_group(
        candidates, ["search_term"], order_by, top_n, "substitute_rank"
    ).select(
        *zero_result_terms.columns,
        "substitute_rank",
        *substitutes.columns,
        "shared_devices",
        "confidence",
    )


def related_terms_model(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return up to three substitutes, learnt from sessions, per term with zero-result searches."""
    searches = read_searches(spark, data_dir, rules)
    return suggest_substitutes(searches, learn_related_terms(searches))


def _get_term_transitions(searches: DataFrame) -> DataFrame:
    """Return distinct term-to-term transitions per device, ignoring empty search terms."""
    steps = session_steps(searches.filter("search_term != ''"))
    transitions = steps.selectExpr(
        "device_id", "previous.term AS origin", "step.term AS destination"
    )
    return transitions.filter("origin != destination").distinct()


def _add_negative_samples(transitions: DataFrame) -> DataFrame:
    """Add a decoy for each transition, using the destination of the previous row in hash order."""
    hashed = transitions.selectExpr(
        "*", "1 AS urn", "xxhash64(device_id, origin, destination) AS draw"
    )
    return with_previous_in_slices(hashed, ["urn"], ["draw"], "destination").selectExpr(
        "device_id",
        "origin",
        "stack(2, false, destination, true, previous) AS (is_decoy, destination)",
    )


def _count_pairs(transitions: DataFrame) -> DataFrame:
    pairs = transitions.filter("origin != destination").selectExpr(
        "*",
        "least(origin, destination) AS term",
        "greatest(origin, destination) AS other",
    )
    return aggregate(
        pairs, ["is_decoy", "term", "other"], {"devices": "count(DISTINCT device_id)"}
    )


def _with_llr_bin(pairs: DataFrame) -> DataFrame:
    """Add `surprise`, a bin for how far a pair's count exceeds that expected under independence.

    Uses the Poisson log-likelihood ratio (LLR). The observed count is reduced by one, because
    every pair needs at least one device to appear.
    """
    endpoints = pairs.filter("NOT is_decoy").selectExpr(
        "explode(array(term, other)) AS term", "devices"
    )
    term_counts = checkpoint(
        aggregate(endpoints, ["term"], {"term_moves": "sum(devices)"})
    )
    total_count = term_counts.selectExpr("coalesce(sum(term_moves), 1)").first()[0]
    joined = lookup(pairs, term_counts, ["term"])
    joined = lookup(
        joined, term_counts.toDF("other", "other_moves"), ["other"], skew_of=pairs
    )

    observed = "(devices - 1)"
    expected = f"(CAST(term_moves AS double) * other_moves / {total_count})"
    llr = f"{observed} * ln({observed} / {expected}) - {observed} + {expected}"
    llr_bin = f"if({observed} > {expected}, least(floor(log2(1 + {llr})), {_NUM_BINS - 1}), 0)"
    return joined.selectExpr(*pairs.columns, f"{llr_bin} AS surprise")


def _with_similarity_bin(pairs: DataFrame) -> DataFrame:
    """Add `likeness`, the binned Jaccard similarity of the two terms' character trigrams."""
    with_trigrams = pairs.selectExpr(
        "*",
        f"{character_ngrams('term', 3)} AS ours",
        f"{character_ngrams('other', 3)} AS theirs",
    )
    jaccard = "size(array_intersect(ours, theirs)) / size(array_union(ours, theirs))"
    return with_trigrams.selectExpr(
        *pairs.columns, f"floor({_NUM_BINS} * {jaccard}) AS likeness"
    )
