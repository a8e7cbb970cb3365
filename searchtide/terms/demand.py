"""Search demand analyses: top terms, trending terms and null-result terms."""

from pyspark.sql import DataFrame, SparkSession

from searchtide.functions.dates import month_start, week_start
from searchtide.functions.funnel import (
    ALL_SESSIONS,
    CONVERTED,
    NO_RESULTS,
    STORE_SEARCH,
)
from searchtide.marts.searches import count_sessions, read_searches
from searchtide.operators.combine import top_per_group
from searchtide.rules import DEFAULT_RULES, Rules

_IS_RANKABLE = "search_id IS NOT NULL AND search_term != ''"


def rank_terms_by_submarket(searches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most searched terms per submarket and month, with ties in term order."""
    group_keys = ["month_start", "submarket_name"]
    conditions = {**ALL_SESSIONS, "search_converted_sessions": CONVERTED}
    monthly = searches.filter(_IS_RANKABLE).selectExpr(
        "*", f"{month_start('dte')} AS month_start"
    )
    terms = count_sessions(monthly, [*group_keys, "search_term"], conditions)
    top_terms = top_per_group(
        terms, group_keys, "search_sessions DESC, search_term", top_n, "term_rank"
    )
    return top_terms.selectExpr(*group_keys, "term_rank", "search_term", *conditions)


def rank_rising_terms(searches: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` terms by week-over-week session gain for each week after the first."""
    weekly = searches.filter(_IS_RANKABLE).selectExpr(
        "*", f"{week_start('dte')} AS week_start"
    )
    term_window = "(PARTITION BY search_term ORDER BY week_start)"
    last_seen_week = f"lag(week_start) OVER {term_window}"
    terms = count_sessions(weekly, ["week_start", "search_term"]).selectExpr(
        "*",
        f"if({last_seen_week} = week_start - 7, lag(search_sessions) OVER {term_window}, 0)"
        " AS previous_sessions",
        f"{last_seen_week} IS NULL AS is_new",
    )
    top_terms = top_per_group(
        terms.filter("search_sessions > previous_sessions"),
        ["week_start"],
        "search_sessions - previous_sessions DESC, search_term",
        top_n,
        "term_rank",
    )
    # Every term gains in the earliest week, so that week can be found in the small ranked result.
    flagged = top_terms.selectExpr(
        "*", "week_start > min(week_start) OVER () AS has_week_before"
    )
    return flagged.filter("has_week_before").selectExpr(
        "week_start",
        "term_rank",
        "search_term",
        "search_sessions",
        "previous_sessions",
        "is_new",
    )


def find_unmet_demand(searches: DataFrame) -> DataFrame:
    """Find terms with null-result store searches per submarket; flag any with results elsewhere."""
    terms = count_sessions(
        searches.filter(f"{STORE_SEARCH} AND search_id IS NOT NULL"),
        ["submarket_name", "search_term"],
        {
            "store_search_sessions": "true",
            "store_search_null_sessions": NO_RESULTS,
            "found_sessions": "num_store_results > 0",
        },
    )
    return terms.selectExpr(
        "* EXCEPT (found_sessions)",
        "store_search_null_sessions / store_search_sessions AS null_rate",
        "sum(found_sessions) OVER (PARTITION BY search_term) > found_sessions AS found_elsewhere",
    ).filter("store_search_null_sessions > 0")


def top_terms_by_submarket(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank the monthly top ten search terms in each submarket.

    Returns one row per month, submarket and rank.
    """
    return rank_terms_by_submarket(read_searches(spark, data_dir, rules))


def trending_terms_weekly(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank the twenty terms with the largest gain in sessions each week.

    Returns one row per week and rank; `is_new` marks a term never searched before.
    """
    return rank_rising_terms(read_searches(spark, data_dir, rules))


def null_result_terms(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Identify supply gaps from searches that returned no stores in a submarket.

    Returns one row per submarket and term with a null-result search; `found_elsewhere`
    distinguishes local gaps from global ones.
    """
    return find_unmet_demand(read_searches(spark, data_dir, rules))
