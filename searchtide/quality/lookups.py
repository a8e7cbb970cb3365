"""Audit the refresh's lookup joins for unmatched rows and fan-out from multiple matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from searchtide.marts.attribution import (
    ORDER_ID,
    get_delivery_gmv,
    filter_reported_stores,
)
from searchtide.marts.intent import FLAG_COLUMNS, flag_scores, key_scores_by_term
from searchtide.marts.searches import count_sessions, normalise_searches
from searchtide.marts.volume import assign_buckets
from searchtide.operators.combine import aggregate, union_all
from searchtide.operators.lineage import checkpoint
from searchtide.operators.lookup import lookup
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sources.tables import Sources


def profile_join(
    join_name: str, left: DataFrame, right: DataFrame, join_key: str
) -> DataFrame:
    """Return one row of left join statistics, computed from each side's row count per join key."""
    left_counts = aggregate(left, [join_key], {"copies": "count(*)"})
    right_counts = aggregate(right, [join_key], {"matches": "count(*)"})
    measures = {
        "left_rows": "copies",
        "null_key_rows": f"if({join_key} IS NULL, copies, 0)",
        "unmatched_rows": f"if({join_key} IS NOT NULL AND matches IS NULL, copies, 0)",
        "multi_match_rows": "if(matches > 1, copies, 0)",
        "joined_rows": "copies * coalesce(matches, 1)",
    }
    return left_counts.join(right_counts, join_key, "left").selectExpr(
        f"'{join_name}' AS join_name",
        *(f"coalesce(sum({sql}), 0) AS {column}" for column, sql in measures.items()),
    )


def profile_lookups(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run `profile_join` on the district, delivery, store and score lookups."""
    facts = sources["search_facts"]
    events = sources["attribution_events"]
    checkouts = events.filter(
        col("conversion_event_label") == rules.checkout_label
    ).selectExpr("store_id", f"{ORDER_ID} AS order_uuid")
    deliveries = get_delivery_gmv(sources["deliveries"])
    stores = filter_reported_stores(sources["vertical_stores"], rules)
    scores = key_scores_by_term(sources["term_scores"])
    return union_all(
        [
            profile_join("district", facts, sources["districts"], "district_id"),
            profile_join("delivery", checkouts, deliveries, "order_uuid"),
            profile_join("store", checkouts, stores, "store_id"),
            profile_join(
                "score", normalise_searches(facts, rules), scores, "search_term"
            ),
        ]
    )


def find_score_conflicts(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find searched terms with multiple flag sets; their dashboard rows repeat once per set."""
    flags = flag_scores(sources["term_scores"], rules)
    flag_sets = aggregate(
        flags, ["search_term", *FLAG_COLUMNS], {"score_rows": "count(*)"}
    )
    terms = aggregate(
        flag_sets,
        ["search_term"],
        {"flag_sets": "count(*)", "score_rows": "sum(score_rows)"},
    )
    conflicts = checkpoint(terms.filter("flag_sets > 1"))
    searches = normalise_searches(sources["search_facts"], rules)
    affected = lookup(searches, conflicts, ["search_term"], "inner")
    return count_sessions(affected, conflicts.columns).selectExpr(
        "*", "search_sessions * (flag_sets - 1) AS extra_sessions"
    )


def find_unscored_terms(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return searched terms that have no score row, with their overall bucket and date range."""
    searches = normalise_searches(sources["search_facts"], rules)
    sessions = aggregate(
        searches,
        ["search_term", "search_id"],
        {"first_dte": "min(dte)", "last_dte": "max(dte)"},
    )
    terms = aggregate(
        sessions,
        ["search_term"],
        {
            "search_sessions": "count(search_id)",
            "first_dte": "min(first_dte)",
            "last_dte": "max(last_dte)",
        },
    )
    scored_terms = (
        key_scores_by_term(sources["term_scores"]).select("search_term").distinct()
    )
    return (
        assign_buckets(terms, rules)
        .filter("search_term IS NOT NULL")
        .join(scored_terms, "search_term", "left_anti")
        .select(
            "search_term", "search_sessions", "volume_bucket", "first_dte", "last_dte"
        )
    )


def join_coverage(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report join coverage between the events and the district, delivery, store and score tables.

    One row per lookup, counting rows with a null join key, no match and multiple matches.
    """
    return profile_lookups(Sources.from_folder(spark, data_dir), rules)


def term_score_conflicts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the terms that are duplicated in the dashboard because their scores conflict.

    One row per term, with the `extra_sessions` by which it inflates dashboard totals.
    """
    return find_score_conflicts(Sources.from_folder(spark, data_dir), rules)


def unscored_terms(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report searched terms that were never scored, as a backlog for the next scoring run.

    One row per term, with its session count, bucket, and first and last search dates.
    """
    return find_unscored_terms(Sources.from_folder(spark, data_dir), rules)
