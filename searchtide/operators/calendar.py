"""Fill gaps in daily time series, so that missing dates count as 0 instead of being skipped."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from searchtide.operators.combine import aggregate, union_all


def get_date_range(df: DataFrame) -> tuple[date | None, date | None]:
    """Return the minimum and maximum `dte`, or (None, None) for an empty DataFrame."""
    min_date, max_date = df.selectExpr("min(dte)", "max(dte)").first()
    return min_date, max_date


def fill_missing_dates(
    df: DataFrame,
    keys: Sequence[str],
    count_columns: Sequence[str],
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    """Sum `count_columns` per key and `dte` in the inclusive date range, filling gaps with 0."""
    start = lit(start_date).cast("date")
    end = lit(end_date).cast("date")
    date_spine = (
        df.select(*keys).distinct().withColumn("dte", explode(sequence(start, end)))
    )
    combined = union_all([df.filter(col("dte").between(start, end)), date_spine])
    return aggregate(
        combined,
        [*keys, "dte"],
        {name: f"coalesce(sum({name}), 0)" for name in count_columns},
    )
