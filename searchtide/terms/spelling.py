"""Identify spelling variants in the long tail and map them to their canonical terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, monotonically_increasing_id

from searchtide.marts.searches import count_sessions, read_searches
from searchtide.marts.volume import bucket_terms
from searchtide.operators.combine import aggregate
from searchtide.operators.graph import connected_components
from searchtide.operators.lineage import checkpoint
from searchtide.operators.lookup import lookup
from searchtide.operators.one_edit import find_min_neighbours, find_one_edit_edges
from searchtide.rules import DEFAULT_RULES, Rules

_IS_POPULAR = "volume_bucket IN ('head', 'torso')"


def match_misspellings(buckets: DataFrame, min_length: int = 4) -> DataFrame:
    """Match each tail or long-tail term to the most searched head or torso term one edit away.

    Terms under `min_length` code points are excluded because one edit yields a different word.
    """
    terms = _assign_node_ids_by_volume(
        buckets.filter(f"length(search_term) >= {min_length}")
    )
    popular = terms.filter(_IS_POPULAR)
    rare = terms.filter(f"NOT {_IS_POPULAR}")
    matches = find_min_neighbours(
        rare.select("node", "text"), popular.select("node", "text")
    )
    corrections = popular.selectExpr(
        "node AS neighbour",
        "text AS matched_term",
        "search_sessions AS matched_sessions",
    )
    return lookup(
        rare.join(checkpoint(matches), "node"), corrections, ["neighbour"]
    ).selectExpr(
        "text AS search_term", "search_sessions", "matched_term", "matched_sessions"
    )


def group_spellings(
    volumes: DataFrame, min_length: int = 6, max_length: int = 60
) -> DataFrame:
    """Cluster terms connected by single edits, labelling each group with its most searched term.

    Only terms of `min_length` to `max_length` code points are linked; the rest form singleton
    groups. Shorter terms would chain unrelated words, and longer ones are pasted rather than typed.
    """
    terms = _assign_node_ids_by_volume(volumes.filter("search_term IS NOT NULL"))
    eligible_terms = terms.filter(f"length(text) BETWEEN {min_length} AND {max_length}")
    components = connected_components(
        find_one_edit_edges(eligible_terms.select("node", "text"))
    )
    members = checkpoint(terms.join(components, "node", "left"))
    linked = members.filter("component IS NOT NULL")
    group_aggs = {
        "group_term": "min_by(text, node)",
        "group_size": "count(*)",
        "group_sessions": "sum(search_sessions)",
    }
    grouped = lookup(
        linked, checkpoint(aggregate(linked, ["component"], group_aggs)), ["component"]
    )
    singletons = members.filter("component IS NULL").selectExpr(
        "text",
        "text AS group_term",
        "1L AS group_size",
        "search_sessions AS group_sessions",
    )
    return singletons.unionByName(
        grouped.select("text", *group_aggs)
    ).withColumnRenamed("text", "search_term")


def misspelled_term_matches(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find spelling correction candidates: rare terms one edit away from a popular term.

    Returns one row per matched rare term.
    """
    return match_misspellings(
        bucket_terms(read_searches(spark, data_dir, rules), rules)
    )


def term_spelling_groups(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group terms with their spelling variants so demand can be measured per group.

    Returns one row per term, with its group's canonical term, size and session count.
    """
    return group_spellings(
        count_sessions(read_searches(spark, data_dir, rules), ["search_term"])
    )


def _assign_node_ids_by_volume(volumes: DataFrame) -> DataFrame:
    """Assign stable `node` IDs in descending volume order and rename `search_term` to `text`."""
    ordered = volumes.orderBy(desc("search_sessions"), "search_term")
    nodes = ordered.withColumn("node", monotonically_increasing_id())
    return checkpoint(nodes.withColumnRenamed("search_term", "text"))
