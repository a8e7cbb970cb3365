"""Compute multiple distinct counts and distinct sums in a single pass.

Spark expands every input row once per distinct aggregate expression. Here all counts share one ID
column and distinct sums are encoded as bitmasks, so each row is shuffled only once.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.functions.bits import BitSet
from searchtide.functions.text import fingerprint
from searchtide.operators.combine import aggregate
from searchtide.operators.packing import shuffle_packed

# 2^16 registers give a standard error of 0.4%. Ranks are capped to keep the sum of 2^-rank exact.
_REGISTER_BITS, _MAX_RANK = 16, 42
# A positive bigint has one bit for each value from 0 to 62.
SET_BITS = 63


class DistinctSums:
    """Expression builder for `sum(DISTINCT value)` over integers that are almost always small.

    Small values are encoded as bitmasks, which any aggregation can merge with a bitwise OR. Every
    other value gets an extra row with an *outlier* column and is deduplicated by grouping on it.
    """

    def __init__(self, names: Iterable[str]) -> None:
        self._names = list(names)
        self.outliers = [f"{name}_outlier" for name in self._names]

    def encode(self, df: DataFrame, id_column: str) -> DataFrame:
        """Encode the value columns as bitmasks and add the outlier rows, which have a null ID."""
        if not self._names:
            return df
        range_checks = [
            f"({name} >= 0 AND {name} < {SET_BITS})" for name in self._names
        ]
        copy_ids = f"if(NOT ({' AND '.join(range_checks)}), sequence(0, {len(range_checks)}), array(0))"
        column_exprs = {id_column: f"if(_copy = 0, {id_column}, NULL)"}
        for copy_id, (name, outlier, in_range) in enumerate(
            zip(self._names, self.outliers, range_checks), 1
        ):
            column_exprs[name] = (
                f"if({in_range}, shiftleft(1L, CAST({name} AS int)), NULL)"
            )
            column_exprs[outlier] = (
                f"if(_copy = {copy_id} AND NOT {in_range}, {name}, NULL)"
            )
        exploded = df.selectExpr("*", f"explode({copy_ids}) AS _copy")
        return exploded.withColumns(
            {name: F.expr(sql) for name, sql in column_exprs.items()}
        )

    def merged(self) -> dict[str, str]:
        """Return the partial aggregates for a grouping whose keys include the outlier columns."""
        return {name: f"bit_or({name})" for name in self._names}

    def totals(self) -> dict[str, str]:
        """Return the final sum aggregates, which are null for a group with no values."""
        totals = {}
        for name, outlier in zip(self._names, self.outliers):
            bitmask_sum = _sum_set_bit_positions(f"bit_or({name})")
            outlier_sum = f"sum({outlier})"
            totals[name] = (
                f"coalesce({bitmask_sum} + coalesce({outlier_sum}, 0), {outlier_sum})"
            )
        return totals


def count_distinct(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    counts: Mapping[str, str],
    sums: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Count the distinct non-null IDs that satisfy each condition, per group.

    Rows are first grouped by keys and ID, which spreads a skewed group across all tasks and
    deduplicates rows before the shuffle.

    Args:
        df: the input DataFrame.
        keys: grouping columns; nulls are grouped together.
        id_column: the ID column to count.
        counts: output column -> SQL condition that at least one of an ID's rows must satisfy.
        sums: output column -> SQL integer expression whose distinct values are summed exactly.
        partition_by: a subset of the keys to shuffle by once instead; suits many small groups.
    """
    sums = sums or {}
    distinct_sums = DistinctSums(sums)
    condition_bits = BitSet(counts)
    predicates = {name: condition_bits.holds("_met", name) for name in counts}
    projected = df.selectExpr(
        *keys,
        f"{id_column} AS _id",
        f"{condition_bits.pack(counts)} AS _met",
        *(f"{expr} AS {name}" for name, expr in sums.items()),
    )
    if partition_by:
        passthrough_columns = [*partition_by, "_id"]
        projected = shuffle_packed(
            projected,
            lambda packed: packed.repartition(*partition_by),
            passthrough_columns,
        )
    partial_keys = [*keys, "_id", *distinct_sums.outliers]
    partial_aggs = {"_met": "bit_or(_met)"}
    final_aggs = {name: f"count(if({predicates[name]}, _id, NULL))" for name in counts}
    preaggregated = aggregate(
        distinct_sums.encode(projected, "_id"),
        partial_keys,
        partial_aggs | distinct_sums.merged(),
    )
    return aggregate(preaggregated, keys, final_aggs | distinct_sums.totals())


def estimate_distinct(
    df: DataFrame, keys: Sequence[str], id_column: str, output_column: str
) -> DataFrame:
    """Estimate the distinct non-null IDs per group using HyperLogLog, one row per used register.

    A task shuffles at most 2^16 narrow rows for a huge group and just one for a tiny group, all in
    generated code. The estimate depends only on the set of IDs, not on duplicates or row order.

    Each ID also sets a bit in its register's 64-bit bitmap. Up to three million IDs, linear
    counting over these bitmaps is far more accurate, and for small groups it is nearly exact.
    """
    num_registers = 1 << _REGISTER_BITS
    num_bits = 64 << _REGISTER_BITS
    rank_bits = f"(shiftright(_hash, {_REGISTER_BITS}) | {1 << _MAX_RANK - 1}L)"
    hashed = df.selectExpr(*keys, f"{fingerprint(id_column)} AS _hash")
    registers = aggregate(
        hashed.selectExpr("*", f"_hash & {num_registers - 1} AS _register"),
        [*keys, "_register"],
        {
            "_rank": f"max(bit_count({rank_bits} ^ ({rank_bits} - 1)))",
            "_marks": "bit_or(shiftleft(1L, int(shiftrightunsigned(_hash, 58))))",
        },
    )
    unset_bits = f"({num_bits} - coalesce(sum(bit_count(_marks)), 0))"
    harmonic_sum = f"(sum(shiftleft(1L, {_MAX_RANK} - _rank)) / {1 << _MAX_RANK}D)"
    estimate = (
        f"if({unset_bits} > {num_bits // 2}, {num_bits} * ln({num_bits} / {unset_bits}),"
        f" {num_registers**2}L / (2 * ln(2) * {harmonic_sum}))"
    )
    return aggregate(
        registers, keys, {output_column: f"CAST(rint({estimate}) AS bigint)"}
    )


def _sum_set_bit_positions(bitmask: str) -> str:
    """Return SQL that sums the set bits' positions, one binary digit of the position at a time."""
    terms = []
    for weight in (1, 2, 4, 8, 16, 32):
        digit_mask = sum(
            1 << position for position in range(SET_BITS) if position & weight
        )
        terms.append(f"{weight}L * bit_count({bitmask} & {digit_mask}L)")
    return f"({' + '.join(terms)})"
