"""Lookup joins that handle heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit, pmod, xxhash64
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from searchtide.operators.combine import aggregate, union_all
from searchtide.operators.lineage import checkpoint
from searchtide.session import SHUFFLE_PARTITIONS_SETTING

BROADCAST_BYTES_SETTING = "spark.searchtide.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Any key outside the 1000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
# A stream's hot keys are not known in advance, so every key gets this many salt buckets.
STREAM_SPLITS_SETTING = "spark.searchtide.streamSplits"
DEFAULT_STREAM_SPLITS = 16
# Hot keys are detected from the first rows of a few files. This affects the plan, not the result.
_SAMPLED_FILES, _SAMPLED_ROWS = 32, 1000
# The first rows of sorted or grouped data are unrepresentative, so sample this fraction instead.
_SAMPLE_FRACTION = 0.01
# Bytes per `KeyBloomFilter` word, and the minimum word count, broadcast regardless of the limit.
_WORD_BYTES, _FEWEST_WORDS = 48, 1024


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    small: bool | None = None,
    skew_of: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Join `table` onto `rows` without sending a hot key of `rows` to a single task.

    The table is broadcast if its measured size is within the limit. Otherwise hot keys are salted
    to spread them across tasks, and only the table's rows for those keys are replicated.

    Args:
        rows: the large side, batch or streaming.
        table: the side with few rows per key. It is evaluated twice, so checkpoint it if expensive.
        on: join keys, with the same names and types on both sides.
        how: "left", "inner", "left_semi" or "left_anti".
        null_safe: whether null keys match each other.
        small: a precomputed `fits_broadcast` result, for loops that already know it.
        skew_of: a DataFrame with the same hot keys as `rows` that is cheaper to evaluate.
        weight: SQL expression for each row's weight, if `skew_of` is already aggregated or sampled.
    """
    row_types = dict(rows.dtypes)
    table_types = dict(table.dtypes)
    if any(row_types[key] != table_types[key] for key in on):
        raise ValueError(f"The keys {list(on)} must have the same types on both sides")
    if fits_broadcast(table) if small is None else small:
        return _join(rows, broadcast(table), on, how, null_safe)

    skew_source = rows if skew_of is None else skew_of
    hot_keys = (
        None if rows.isStreaming else _find_hot_key_hashes(skew_source, on, weight)
    )
    # Salting by input partition ID separates even exact duplicates and is stable across retries.
    salted = _with_split_counts(rows, hot_keys, on).selectExpr(
        "*", "spark_partition_id() % _splits AS _salt"
    )
    replicated = _replicate_per_salt(table, hot_keys, on, "_salt")
    return _join(
        salted.drop("_splits"), replicated, [*on, "_salt"], how, null_safe
    ).drop("_salt")


def salt_groups(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    group_keys: Sequence[str],
    weight: str,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Add `salt_column` to both sides of a lookup, splitting hot keys but keeping groups intact.

    A single shuffle by key and salt then serves both the aggregation by `group_keys` and the join.
    `weight` is a SQL expression for the number of input rows that each table row represents.
    """
    hot_keys = _find_hot_key_hashes(table, on, weight)
    salt_expr = (
        f"int(pmod(xxhash64({', '.join(group_keys)}), _splits)) AS {salt_column}"
    )
    salted = (
        _with_split_counts(rows, hot_keys, on)
        .selectExpr("*", salt_expr)
        .drop("_splits")
    )
    return salted, _replicate_per_salt(table, hot_keys, on, salt_column)


def lookup_many(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Run a left `lookup` against a table that may itself have hot keys.

    The table's rows for each hot key are split into slices, and matching input rows are replicated
    so that each slice is joined in a separate task.
    """
    if not _is_large_on_disk(table) and fits_broadcast(table):
        return lookup(rows, table, on, small=True)
    table = table.dropna(subset=list(on))
    hot_keys = _find_hot_keys(_sample_rows(table), on).withColumnRenamed(
        "_splits", "_slices"
    )

    def with_slice(
        df: DataFrame, slice_expr: str = "explode(sequence(0, _slices - 1))"
    ) -> DataFrame:
        with_counts = lookup(df, hot_keys, on, small=True).fillna({"_slices": 1})
        return with_counts.selectExpr("*", f"{slice_expr} AS _slice")

    sliced = with_slice(
        table, f"int(pmod(xxhash64({', '.join(table.columns)}), _slices))"
    )
    joined = lookup(
        with_slice(rows),
        sliced.drop("_slices").withColumn("_found", lit(True)),
        [*on, "_slice"],
        small=False,
        skew_of=with_slice(_sample_rows(rows if skew_of is None else skew_of)),
        weight="1",
    )
    # A hot key always has a match in the table, so unmatched rows from empty slices can be dropped.
    return joined.filter("_found OR _slices = 1").drop("_slice", "_slices", "_found")


def split_by_key_frequency(
    rows: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those with regular keys and those with hot keys that could overload a task.

    At most `MAX_HOT_KEYS` keys are treated as hot. All rows for a key end up on the same side, with
    nulls treated as equal. `rows` is evaluated three times.
    """
    hot_keys = _find_hot_key_hashes(
        rows.select(*on).sample(_SAMPLE_FRACTION, seed=0), on, "1"
    )
    hashed = rows.withColumn("_key", xxhash64(*on))
    subsets = (
        lookup(hashed, hot_keys, ["_key"], how, small=True)
        for how in ("left_anti", "left_semi")
    )
    return tuple(subset.drop("_key") for subset in subsets)


class KeyBloomFilter:
    """A Bloom filter over a DataFrame's keys, used to split a large table without shuffling it.

    The filter is sized to the broadcast limit. Each key's hash selects a word and sets four of its
    bits, with nulls treated as equal. `within` may also return all rows of false-positive keys,
    increasingly so as the filter fills up. `without` always returns the exact complement.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]) -> None:
        key_hash = f"xxhash64({', '.join(on)})"
        num_words = max(_get_broadcast_limit(rows) // _WORD_BYTES, _FEWEST_WORDS)
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
            for offset in range(0, 24, 6)
        )
        self._place = [
            f"pmod(shiftright({key_hash}, 24), {num_words}) _word",
            f"{' | '.join(bit_exprs)} _bits",
        ]
        key_bits = rows.selectExpr(*self._place)
        self._words = checkpoint(
            aggregate(key_bits, ["_word"], {"_set": "bit_or(_bits)"})
        )

    def within(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._filter(rows, "left_semi")

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._filter(rows, "left_anti")

    def mark(self, rows: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean `flag_column` that is true for the rows that `within` would return."""
        flagged = self._filter(rows, "left").withColumn(
            flag_column, col("_set").isNotNull()
        )
        return flagged.drop("_used_word", "_set")

    def _filter(self, rows: DataFrame, how: str) -> DataFrame:
        words = broadcast(self._words.withColumnRenamed("_word", "_used_word"))
        might_contain = expr("_word = _used_word AND (_bits & _set) = _bits")
        return (
            rows.selectExpr("*", *self._place)
            .join(words, might_contain, how)
            .drop("_word", "_bits")
        )


def fits_broadcast(table: DataFrame) -> bool:
    """Scan the table to check whether its size is within the session's broadcast limit."""
    row_bytes = " + ".join(
        ["16L", *(_field_size_expr(field) for field in table.schema)]
    )
    return table.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()[0][
        0
    ] < _get_broadcast_limit(table)


def _is_large_on_disk(table: DataFrame) -> bool:
    """Check whether plan statistics already put a file-backed table over the broadcast limit."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) > _get_broadcast_limit(table) and bool(
        table.inputFiles()
    )


def _get_broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )


def _field_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({field.name}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "16"
    return f"64 + coalesce(octet_length(CAST({field.name} AS string)), 0)"


def _sample_rows(rows: DataFrame) -> DataFrame:
    """Return the first rows of a few random files, or all rows if not read directly from files."""
    try:
        path = rows.metadataColumn("_metadata").file_path
        rows.select(path)
    except AnalysisException:
        return rows
    num_files = max(len(rows.inputFiles()), 1)
    file_bucket = pmod(xxhash64(path), lit(num_files))
    sampled_buckets = range(min(num_files, _SAMPLED_FILES))
    return union_all(
        rows.filter(file_bucket == bucket).limit(_SAMPLED_ROWS)
        for bucket in sampled_buckets
    )


def _find_hot_key_hashes(
    rows: DataFrame, on: Sequence[str], weight: str | None
) -> DataFrame:
    hashed = (rows if weight else _sample_rows(rows)).withColumn("_key", xxhash64(*on))
    return _find_hot_keys(hashed, ["_key"], weight or "1")


def _find_hot_keys(rows: DataFrame, on: Sequence[str], weight: str = "1") -> DataFrame:
    """Return up to `MAX_HOT_KEYS` keys and split counts, aiming for a quarter partition per split."""
    num_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    key_counts = aggregate(rows, on, {"_rows": f"sum({weight})"})
    top_keys = key_counts.orderBy(desc("_rows")).limit(MAX_HOT_KEYS)
    target_splits = (
        f"ceil({4 * num_partitions} * try_divide(_rows, sum(_rows) OVER ()))"
    )
    splits_expr = f"CAST(least({target_splits}, _rows) AS int) AS _splits"
    return checkpoint(top_keys.selectExpr(*on, splits_expr).filter("_splits > 1"))


def _with_split_counts(
    rows: DataFrame, hot_keys: DataFrame | None, on: Sequence[str]
) -> DataFrame:
    if hot_keys is None:
        num_splits = rows.sparkSession.conf.get(
            STREAM_SPLITS_SETTING, str(DEFAULT_STREAM_SPLITS)
        )
        return rows.withColumn("_splits", lit(max(int(num_splits), 1)))
    joined = rows.withColumn("_key", xxhash64(*on)).join(
        broadcast(hot_keys), "_key", "left"
    )
    return joined.fillna({"_splits": 1}).drop("_key")


def _replicate_per_salt(
    table: DataFrame, hot_keys: DataFrame | None, on: Sequence[str], salt_column: str
) -> DataFrame:
    salt_expr = f"explode(sequence(0, _splits - 1)) AS {salt_column}"
    return (
        _with_split_counts(table, hot_keys, on)
        .selectExpr("*", salt_expr)
        .drop("_splits")
    )


def _join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in on}
    operator = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{key} {operator} {alias}" for key, alias in key_aliases.items()
    )
    joined = rows.join(table.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop(*key_aliases.values())
