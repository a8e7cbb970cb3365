"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from searchtide.session import SHUFFLE_PARTITIONS_SETTING


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, which serves as a proxy for data volume."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))


def with_group_extreme(
    df: DataFrame,
    key: str,
    agg_fn: Callable[[str], Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the `F.min` or `F.max` of `value_col` for each non-null `key`.

    Groups are salted by value to mitigate skew, so the final aggregation for each key processes
    only one row per salt.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(value_col), lit(get_shuffle_partitions(df)))
    )
    partial_agg = salted.groupBy(key, "_salt").agg(agg_fn(value_col).alias(output_col))
    final_agg = partial_agg.withColumn(
        output_col, agg_fn(output_col).over(Window.partitionBy(key))
    )
    return salted.join(final_agg, [key, "_salt"]).drop("_salt")


def pack(df: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `helper_cols`, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"), *(v.alias(k) for k, v in helper_cols.items())
    )


def unpack(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Reverse `pack` and append `extra_cols`, replacing any original columns of the same name."""
    extra_names = {name.lower() for name in extra_cols}
    row_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_names
    ]
    return df.select(
        *(col("row").getField(name).alias(name) for name in row_cols), *extra_cols
    )
