"""Filter and normalise raw searches into the search base shared by all reports."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from searchtide.functions.dates import in_dates, local_date, on_or_after
from searchtide.functions.funnel import ALL_SESSIONS
from searchtide.functions.text import normalise_term, composite_id, matches_like
from searchtide.operators.distinct import count_distinct
from searchtide.operators.lookup import lookup
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sources.tables import Sources

# A search session is identified by its app session, raw search term and device.
SEARCH_ID = composite_id("session_id", "search_term", "device_id")

SEARCH_BASE_COLUMNS = (
    "search_event_id",
    "dte",
    "search_term",
    "search_type",
    "search_id",
    "search_event_start_ts",
    "device_id",
    "session_id",
    "is_search_converted",
    "first_converted_position",
    "is_search_clicked",
    "first_clicked_position",
    "num_store_results",
    "platform",
    "district_name",
    "origin",
    "country_name",
    "submarket_name",
    "region_name",
    "experience",
    "is_user_id_null",
    "search_date",
)

_REPORTED_TYPE_EXPR = """
    CASE WHEN search_type = 'core_search' THEN 'store_search'
         WHEN suggestion_type = 'cuisine_filter' THEN 'cuisine_filter'
         ELSE search_type END
"""


def in_period(rules: Rules) -> Column:
    """Return a predicate for raw searches that started on or after the cutoff."""
    return expr(on_or_after("search_event_start_ts", rules.search_zone, rules.cutoff))


def has_reported_type(rules: Rules) -> Column:
    """Return a predicate for raw searches whose type is neither null nor excluded."""
    search_type = col("search_type")
    is_allowed = search_type.isNotNull()
    for pattern in rules.excluded_search_types:
        is_allowed &= ~matches_like(search_type, pattern)
    return is_allowed


def in_experience(rules: Rules) -> Column:
    """Return a predicate for raw searches in the configured storefront experience."""
    return col("experience").eqNullSafe(rules.experience)


def normalise_searches(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter batch or streaming searches and map them to the report schema, keeping duplicates.

    A refined search uses its parent term, so searches with the same intent share one term.
    The result also includes a few raw columns that the search base omits.
    """
    filtered = facts.filter(
        in_period(rules) & in_experience(rules) & has_reported_type(rules)
    )
    return filtered.selectExpr(
        "search_event_id",
        "search_event_start_ts",
        f"{local_date('search_event_start_ts', rules.search_zone)} AS dte",
        "search_date",
        "loaded_at",
        "device_id",
        "session_id",
        f"{SEARCH_ID} AS search_id",
        f"{normalise_term('coalesce(parent_term, search_query, search_term)')} AS search_term",
        "parent_term AS raw_parent_term",
        "search_term AS raw_search_term",
        f"{_REPORTED_TYPE_EXPR} AS search_type",
        "search_origin AS origin",
        "platform",
        "experience",
        "is_user_id_null",
        "country_name",
        "region_name",
        "submarket_name",
        "district_id",
        "num_results_on_submission AS num_store_results",
        "is_search_clicked",
        "first_clicked_card_vertical_position AS first_clicked_position",
        "is_search_converted",
        "first_converted_vertical_position AS first_converted_position",
    )


def read_searches(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read and normalise the searches in a source directory."""
    return normalise_searches(
        Sources.from_folder(spark, data_dir)["search_facts"], rules
    )


def build_search_base_rows(
    sources: Sources,
    rules: Rules = DEFAULT_RULES,
    dates: Collection[date] | None = None,
    searches: DataFrame | None = None,
) -> DataFrame:
    """Left join district names to normalised searches, optionally filtered to `dates`.

    If already normalised `searches` are passed, columns missing from them are omitted.
    """
    if searches is None:
        searches = normalise_searches(sources["search_facts"], rules)
    if dates is not None:
        searches = searches.filter(in_dates("dte", dates))
    enriched = lookup(searches, sources["districts"], ["district_id"])
    return enriched.selectExpr(
        *(name for name in SEARCH_BASE_COLUMNS if name in enriched.columns)
    )


def count_sessions(
    searches: DataFrame,
    keys: Sequence[str],
    counts: Mapping[str, str] = ALL_SESSIONS,
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count distinct search sessions per group at the given funnel steps."""
    return count_distinct(searches, keys, "search_id", counts, sums)


def search_base(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return in-scope searches with the column names and normalised terms used by all reports.

    Returns one row per logged search on or after the cutoff, without deduplication.
    """
    return build_search_base_rows(Sources.from_folder(spark, data_dir), rules)
