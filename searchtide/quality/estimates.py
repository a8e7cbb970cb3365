"""Measure the accuracy of approximate session counts before enabling them."""

from pyspark.sql import DataFrame, SparkSession

from searchtide.marts.searches import read_searches
from searchtide.marts.volume import bucket_terms
from searchtide.operators.combine import aggregate
from searchtide.operators.lookup import lookup
from searchtide.rules import DEFAULT_RULES, Rules


def compare_bucket_tables(exact: DataFrame, estimated: DataFrame) -> DataFrame:
    """Count terms by exact and estimated bucket, with the maximum relative error per group."""
    estimates = estimated.selectExpr(
        "search_term",
        "search_sessions AS estimate",
        "volume_bucket AS estimated_bucket",
    )
    relative_error = "abs(estimate - search_sessions) / greatest(search_sessions, 1)"
    return aggregate(
        lookup(exact, estimates, ["search_term"], null_safe=True),
        ["volume_bucket", "estimated_bucket"],
        {
            "terms": "count(*)",
            "search_sessions": "sum(search_sessions)",
            "estimated_sessions": "sum(estimate)",
            "max_relative_error": f"max({relative_error})",
        },
    )


def bucket_estimate_drift(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the bucket changes and count errors caused by approximate session counts."""
    searches = read_searches(spark, data_dir, rules)
    estimated = bucket_terms(searches, rules, approximate=True)
    return compare_bucket_tables(bucket_terms(searches, rules), estimated)
