"""Helpers for common DataFrame operations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Group by `keys` and compute each named SQL aggregate."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, top_n: int, rank_column: str
) -> DataFrame:
    """Return the first `top_n` rows per group by the SQL `order_by`, numbered in `rank_column`.

    Spark also applies this rank filter before the shuffle, so each group shuffles at most `top_n`
    rows per input partition, regardless of its size.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{row_number} AS {rank_column}").filter(
        f"{rank_column} <= {top_n}"
    )
