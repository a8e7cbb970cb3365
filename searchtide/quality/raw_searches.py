"""Data quality audits of raw searches: filter outcomes, invalid rows and search id collisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, when

from searchtide.functions.dates import local_date
from searchtide.marts.searches import (
    SEARCH_ID,
    has_reported_type,
    in_experience,
    in_period,
    read_searches,
)
from searchtide.operators.combine import aggregate
from searchtide.operators.lineage import checkpoint
from searchtide.operators.lookup import lookup
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sinks.target import TableSpec, Target
from searchtide.sources.tables import Sources

QUARANTINE = TableSpec("search_facts_quarantine")

FAILURE_CONDITIONS = {
    "bad_time": "search_event_start_ts IS NULL OR search_event_start_ts > loaded_at",
    "bad_flag": "(is_search_clicked IN (0, 1) AND is_search_converted IN (0, 1)) IS NOT TRUE",
    "converted_without_click": "is_search_converted = 1 AND is_search_clicked = 0",
    "missing_position": (
        "is_search_clicked = 1 AND first_clicked_card_vertical_position IS NULL"
        " OR is_search_converted = 1 AND first_converted_vertical_position IS NULL"
    ),
    "stray_position": (
        "is_search_clicked = 0 AND first_clicked_card_vertical_position IS NOT NULL"
        " OR is_search_converted = 0 AND first_converted_vertical_position IS NOT NULL"
    ),
    "negative_results": "num_results_on_submission < 0",
    "unknown_district": "district_id IS NOT NULL AND is_known_district IS NULL",
}


def count_filter_outcomes(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count raw searches per day by outcome: kept, or the first search base filter they fail."""
    outcome = (
        when(isnull("search_event_start_ts"), "no_time")
        .when(~in_period(rules), "before_cutoff")
        .when(isnull("search_type"), "no_type")
        .when(~has_reported_type(rules), "excluded_type")
        .when(~in_experience(rules), "other_experience")
        .when(expr(f"{SEARCH_ID} IS NULL"), "kept_without_id")
        .otherwise("kept")
    )
    search_date = expr(local_date("search_event_start_ts", rules.search_zone))
    outcomes = facts.select(search_date.alias("dte"), outcome.alias("outcome"))
    return aggregate(outcomes, ["dte", "outcome"], {"row_count": "count(*)"})


def find_invalid_searches(facts: DataFrame, districts: DataFrame) -> DataFrame:
    """Return the full rows matching any of `FAILURE_CONDITIONS`, naming each in `reasons`."""
    known_districts = districts.selectExpr("district_id", "true AS is_known_district")
    reason_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in FAILURE_CONDITIONS.items()
    )
    validated = lookup(facts, known_districts, ["district_id"]).selectExpr(
        *facts.columns, f"concat_ws(',', {reason_exprs}) AS reasons"
    )
    return validated.filter("reasons != ''")


def find_id_collisions(searches: DataFrame) -> DataFrame:
    """Find search ids that several distinct (session, raw term, device) triples concatenate to.

    For a given id, the field boundaries uniquely identify the triple. The full scan therefore only
    compares one number per id, and distinct counts are computed for the few colliding ids alone.
    """
    id_boundaries = searches.filter("search_id IS NOT NULL").selectExpr(
        "search_id",
        "search_event_id",
        "dte",
        "shiftleft(CAST(octet_length(session_id) AS bigint), 32) + octet_length(device_id) AS cut",
    )
    collision_flags = aggregate(
        id_boundaries, ["search_id"], {"collides": "min(cut) < max(cut)"}
    )
    colliding_ids = checkpoint(collision_flags.filter("collides").select("search_id"))
    return aggregate(
        lookup(id_boundaries, colliding_ids, ["search_id"], "left_semi"),
        ["search_id"],
        {
            "triples": "count(DISTINCT cut)",
            "events": "count(DISTINCT search_event_id)",
            "first_dte": "min(dte)",
            "last_dte": "max(dte)",
        },
    )


def search_filter_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report how many raw searches each filter excludes from the reports.

    One row per day and outcome. The counts sum to the source row count.
    """
    return count_filter_outcomes(
        Sources.from_folder(spark, data_dir)["search_facts"], rules
    )


def search_facts_validation(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish invalid raw searches to a quarantine table and return their failure reasons.

    One row per invalid source row. The reports themselves still count these rows.
    """
    sources = Sources.from_folder(spark, data_dir)
    quarantine = Target.at(spark, target_dir).table(QUARANTINE)
    quarantine.replace(
        find_invalid_searches(sources["search_facts"], sources["districts"])
    )
    return quarantine.read().select("search_event_id", "loaded_at", "reasons")


def search_id_collisions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report search id collisions, which make different searches count as one session.

    One row per colliding id, with its distinct triple count, event count and date range.
    """
    return find_id_collisions(read_searches(spark, data_dir, rules))
