"""Regional differences and month-over-month transitions in volume buckets."""

from pyspark.sql import DataFrame, SparkSession

from searchtide.functions.dates import month_start
from searchtide.marts.searches import read_searches
from searchtide.marts.volume import bucket_terms
from searchtide.operators.combine import aggregate, union_all
from searchtide.rules import DEFAULT_RULES, Rules


def compare_regional_buckets(
    searches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Bucket terms within each region and add their `overall_bucket` (null for the null term)."""
    regional = bucket_terms(searches, rules, within=["region_name"])
    overall = bucket_terms(searches, rules).selectExpr(
        "search_term", "volume_bucket AS overall_bucket"
    )
    joined = regional.join(overall, "search_term", "left")
    return joined.selectExpr(*regional.columns, "overall_bucket")


def count_bucket_transitions(
    searches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count terms per month-over-month bucket transition, using 'absent' when not searched."""
    monthly = searches.selectExpr("*", f"{month_start('dte')} AS month_start")
    buckets = bucket_terms(monthly, rules, within=["month_start"])
    current_buckets = buckets.withColumnRenamed("volume_bucket", "to_bucket")
    previous_buckets = buckets.selectExpr(
        "add_months(month_start, 1) AS month_start",
        "search_term",
        "volume_bucket AS from_bucket",
    )
    terms = aggregate(
        union_all([current_buckets, previous_buckets]),
        ["month_start", "search_term"],
        {
            "from_bucket": "coalesce(max(from_bucket), 'absent')",
            "to_bucket": "coalesce(max(to_bucket), 'absent')",
            "search_sessions": "coalesce(max(search_sessions), 0)",
        },
    )
    transitions = aggregate(
        terms,
        ["month_start", "from_bucket", "to_bucket"],
        {"terms": "count(*)", "search_sessions": "sum(search_sessions)"},
    )
    # Keep months after the first that have searches. The windows see at most 24 rows per month.
    is_comparable = (
        "month_start > min(month_start) OVER ()"
        " AND max(to_bucket != 'absent') OVER (PARTITION BY month_start)"
    )
    return (
        transitions.selectExpr("*", f"{is_comparable} AS compared")
        .filter("compared")
        .drop("compared")
    )


def volume_bucket_by_region(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare regional and overall volume buckets to identify regionally popular terms.

    Returns one row per region and term, with both buckets.
    """
    return compare_regional_buckets(read_searches(spark, data_dir, rules), rules)


def volume_bucket_migration(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure the month-over-month stability of volume buckets.

    Returns one row per month, previous bucket and current bucket.
    """
    return count_bucket_transitions(read_searches(spark, data_dir, rules), rules)
