"""Skew-tolerant lag and as-of lookups over ordered sequences of any length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from searchtide.operators.combine import aggregate
from searchtide.operators.lineage import checkpoint, stage
from searchtide.operators.lookup import lookup, split_by_key_frequency

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Add a `previous` column with the last non-null `value` of preceding rows with the same keys.

    Rows are ordered by `order`, then by `value`. If every row has a value, this is equivalent to
    `lag`. Over a union of two datasets where only one has values, it is an as-of join.

    Regular keys use one shuffle and a plain window. Only hot keys are split into slices.
    """
    regular_rows, hot_key_rows = split_by_key_frequency(stage(rows), keys)
    windowed = regular_rows.selectExpr(
        "*", f"{_previous_non_null(keys, order, value)} AS previous"
    )
    return windowed.unionByName(
        with_previous_in_slices(hot_key_rows, keys, order, value)
    )


def with_previous_in_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Compute `with_previous` for rows that are known to form a few long sequences.

    A window partitioned by `keys` would put a whole sequence in one task. Instead, the rows are
    range-partitioned into evenly sized slices, regardless of key boundaries. Each slice is windowed
    independently, and one summary row per slice carries its last value forward to later slices.
    """
    keys_sql = ", ".join(keys)
    order_sql = ", ".join([*order, value])
    # The input partition ID breaks ties between identical rows. Checkpointing keeps slices stable.
    sliced = checkpoint(
        rows.selectExpr("*", "spark_partition_id() AS _origin")
        .repartitionByRange(*keys, *order, value, "_origin")
        .selectExpr(*rows.columns, "spark_partition_id() AS _slice")
    )
    entry_expr = (
        f"if({value} IS NULL, NULL, struct(struct({keys_sql}) AS _keys, {order_sql}))"
    )
    carryovers = aggregate(
        sliced, ["_slice"], {"_last": f"max({entry_expr})"}
    ).selectExpr(
        "_slice",
        f"last(_last, true) OVER (ORDER BY _slice {_PRECEDING_ROWS_FRAME}) AS _handed",
    )
    previous_in_slice = _previous_non_null([*keys, "_slice"], order, value)
    carryover_expr = f"if(_handed._keys = struct({keys_sql}), _handed.{value}, NULL)"
    repartitioned = sliced.repartitionById(
        max(sliced.rdd.getNumPartitions(), 1), "_slice"
    )
    windowed = repartitioned.selectExpr("*", f"{previous_in_slice} AS _in_slice")
    return lookup(
        windowed, checkpoint(carryovers), ["_slice"], skew_of=sliced
    ).selectExpr(*rows.columns, f"coalesce(_in_slice, {carryover_expr}) AS previous")


def _previous_non_null(keys: Sequence[str], order: Sequence[str], value: str) -> str:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join([*order, value])}"
    return f"last({value}, true) OVER ({window} {_PRECEDING_ROWS_FRAME})"
