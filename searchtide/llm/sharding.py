"""Split records into shards of equal byte size using sampled range boundaries.

Records are sorted by a key, then by the hash of their id. A size-weighted sample of keys splits the
key space into many small ranges, whose exact sizes are then computed. A range that spans a shard
boundary and is too large to place that boundary accurately is resampled. Only the range boundaries
(splitters) are collected to the driver, and their count depends on the shard and task counts.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    shiftleft,
    xxhash64,
)

from searchtide.llm.arrays import lengths_to_offsets
from searchtide.llm.frames import pack, read_table, get_shuffle_partitions, unpack
from searchtide.operators.combine import aggregate
from searchtide.operators.lineage import staging

# Initial samples per shard or task, and extra samples per shard boundary in an oversized range.
_SAMPLES_PER_PART, _SAMPLES_PER_END = 32, 256
# A range spanning a shard boundary is subdivided while it exceeds this fraction of a shard.
_OVERSIZED_RANGE_THRESHOLD = 0.001
_LEAST, _GREATEST = -(2**63), 2**63 - 1


def assign_shards(
    records: DataFrame,
    shards: int = 16,
    size: Column | None = None,
    key: Column | None = None,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add each record's `size`, `shard` and `slot`, a contiguous 0-based index within the shard.

    A shard's size deviates from the mean by at most `tolerance` times the mean or the largest
    record's size, whichever is greater. A group stays in one shard unless it exceeds that limit.
    The output is range partitioned and sorted by shard and slot, with each shard spread over as
    many tasks as it needs. The result is independent of the input partitioning.

    Null texts form one group and have size 1, like empty ones. Rows with the same group and id,
    including null, are placed together as a single record but get distinct slots. Small inputs may
    leave some shards empty. Other columns pass through unless an added column has the same name.

    Args:
        records: rows with a `doc_id` column.
        shards: the number of shards.
        size: the record size in bytes, clamped to at least 1. Defaults to the byte length of
            `text` plus one.
        key: the integer sort key, nulls first. Defaults to a hash of `text`. Records with equal
            keys form a group.
        tolerance: the imbalance allowed to avoid splitting a group, as a fraction of a shard.
    """
    if shards < 1:
        raise ValueError("At least one shard is needed")
    rows = pack(
        records,
        size=greatest((text_size() if size is None else size).cast("long"), lit(1)),
        major=(
            xxhash64("text") if key is None else coalesce(key.cast("long"), lit(_LEAST))
        ),
        minor=xxhash64("doc_id"),
    )
    num_tasks = get_shuffle_partitions(records)
    with staging(records.sparkSession) as stage:
        ranges = _compute_weighted_ranges(stage(rows.drop("row")), shards, num_tasks)
    shard_ids = _assign_ranges_to_shards(ranges, shards, tolerance)
    row_offsets = lengths_to_offsets(ranges.rows)
    byte_offsets = lengths_to_offsets(ranges.bytes)
    cumulative_load = row_offsets / max(row_offsets[-1], 1) + byte_offsets / max(
        byte_offsets[-1], 1
    )
    assigned = _with_range(
        rows,
        ranges.splitters,
        shard=shard_ids,
        first_slot=row_offsets[:-1]
        - row_offsets[np.searchsorted(shard_ids, shard_ids)],
        task=(cumulative_load[:-1] / 2 * num_tasks).astype(np.int64),
    ).withColumns({name: col(name).cast("int") for name in ("shard", "task")})
    slot_expr = "first_slot - 1 + row_number() OVER (PARTITION BY task, range ORDER BY major, minor)"
    with_slots = assigned.repartitionById(num_tasks, "task").selectExpr(
        "*", f"{slot_expr} AS slot"
    )
    return unpack(with_slots, "size", "shard", "slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new path, partitioned by shard, each file sorted by slot."""
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def storage_order_key(records: DataFrame) -> Column | None:
    """Return a sort key preserving Spark's Parquet write order, or None for non-Parquet input."""
    try:
        metadata = records.metadataColumn("_metadata")
        records.select(metadata.row_index)
    except AnalysisException:
        return None
    task_id, file_index = (
        coalesce(
            regexp_extract(metadata.file_name, pattern, 1).try_cast("long"), lit(0)
        )
        for pattern in (r"^part-(\d+)", r"[-.]c(\d+)\.")
    )
    return shiftleft(shiftleft(task_id, 10) + file_index, 31) + metadata.row_index


def text_size() -> Column:
    """Return the UTF-8 byte length of `text`, plus one for the record terminator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards of equal byte size and add a text checksum."""
    doc_metadata = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        text_size().alias("size"),
        expr("crc32(coalesce(text, '')) AS text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    assigned = assign_shards(doc_metadata, 16, col("size"), col("text_hash"))
    shard_columns = ("'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard")
    return assigned.selectExpr("doc_id", "size", "text_crc32", *shard_columns)


@dataclass(frozen=True)
class _KeyRanges:
    """Sorted (major, minor) range start keys, with statistics for each range."""

    splitters: np.ndarray
    rows: np.ndarray
    bytes: np.ndarray
    largest: np.ndarray
    divisible: np.ndarray


def _compute_weighted_ranges(
    keys: DataFrame, shards: int, num_tasks: int
) -> _KeyRanges:
    """Subdivide the key space by sampling until no range spanning a shard boundary is oversized."""
    ranges = _weigh(keys, np.array([[_LEAST, _LEAST]]))
    sample_counts = ranges.divisible * _SAMPLES_PER_PART * max(shards, num_tasks)
    for iteration in count():
        if not sample_counts.any():
            return ranges
        ranges = _weigh(keys, _subdivide_ranges(keys, ranges, sample_counts, iteration))
        target_bytes = ranges.bytes.sum() / shards
        boundary_ranges = np.searchsorted(
            np.cumsum(ranges.bytes), target_bytes * np.arange(1, shards)
        )
        oversized = ranges.divisible * (
            ranges.bytes > _OVERSIZED_RANGE_THRESHOLD * target_bytes
        )
        sample_counts = (
            oversized
            * np.bincount(boundary_ranges, minlength=len(oversized))
            * _SAMPLES_PER_END
        )


def _weigh(keys: DataFrame, splitters: np.ndarray) -> _KeyRanges:
    aggregations = {
        "rows": "count(1)",
        "bytes": "sum(size)",
        "largest": "max(size)",
        "divisible": "int(min(major) < max(major) OR min(minor) < max(minor))",
    }
    stats = aggregate(_with_range(keys, splitters), ["range"], aggregations).toArrow()
    dense_stats = np.zeros((len(aggregations), len(splitters)), np.int64)
    dense_stats[:, stats["range"].to_numpy()] = [
        stats[name].to_numpy() for name in aggregations
    ]
    return _KeyRanges(splitters, *dense_stats)


def _subdivide_ranges(
    keys: DataFrame, ranges: _KeyRanges, sample_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Add about `sample_counts` keys per range to the splitters, plus both bounds of their groups.

    Sampling is weighted by size. Small records are slightly oversampled to limit rows per range.
    """
    range_stats = {"samples": sample_counts, "rows": ranges.rows, "bytes": ranges.bytes}
    with_stats = _with_range(keys, ranges.splitters, **range_stats)
    uniform_expr = f"shiftrightunsigned(xxhash64({seed}, major, minor), 11) / {2**53}D"
    sampled = with_stats.filter(
        f"{uniform_expr} < samples * greatest(size / bytes, 0.25 / rows)"
    )
    sampled_keys = sampled.select("major", "minor").distinct().toArrow()
    majors = sampled_keys["major"].to_numpy()
    minors = sampled_keys["minor"].to_numpy()
    bounds = np.concatenate([majors, majors[majors < _GREATEST] + 1])
    new_splitters = np.column_stack(
        [np.r_[majors, bounds], np.r_[minors, np.full(len(bounds), _LEAST)]]
    )
    return np.unique(np.concatenate([ranges.splitters, new_splitters]), axis=0)


def _assign_ranges_to_shards(
    ranges: _KeyRanges, shards: int, tolerance: float
) -> np.ndarray:
    """End each shard at the splitter nearest its quantile, preferring a nearby group boundary."""
    offsets = lengths_to_offsets(ranges.bytes)
    quantiles = offsets[-1] / shards * np.arange(1, shards)
    group_bounds = _nearest(
        offsets[np.append(ranges.splitters[:, 1] == _LEAST, True)], quantiles
    )
    max_deviation = max(tolerance * offsets[-1] / shards, ranges.largest.max()) / 2
    within_tolerance = np.abs(group_bounds - quantiles) <= max_deviation
    shard_bounds = np.where(
        within_tolerance, group_bounds, _nearest(offsets, quantiles)
    )
    return np.searchsorted(np.sort(shard_bounds), offsets[:-1], "right")


def _nearest(candidates: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return candidates[np.searchsorted((candidates[:-1] + candidates[1:]) / 2, targets)]


def _with_range(
    rows: DataFrame, splitters: np.ndarray, /, **range_columns: np.ndarray
) -> DataFrame:
    """Add each row's `range` index, found by binary search, and that range's integer columns."""
    lookup_table = {"range": np.arange(len(splitters)), **range_columns}
    broadcast_ranges = rows.sparkSession.sparkContext.broadcast(
        (_encode_sort_keys(*splitters.T), lookup_table)
    )

    @arrow_udf(", ".join(f"{name} long" for name in lookup_table))
    def find_range(majors: pa.Array, minors: pa.Array) -> pa.Array:
        starts, columns = broadcast_ranges.value
        indices = (
            starts.searchsorted(
                _encode_sort_keys(majors.to_numpy(), minors.to_numpy()), "right"
            )
            - 1
        )
        return pa.record_batch(
            {name: values[indices] for name, values in columns.items()}
        ).to_struct_array()

    return rows.withColumn("found", find_range("major", "minor")).select(
        *rows.columns, "found.*"
    )


def _encode_sort_keys(majors: np.ndarray, minors: np.ndarray) -> np.ndarray:
    """Encode pairs of signed integers as order-preserving byte strings."""
    return (
        (np.column_stack([majors, minors]) ^ _LEAST)
        .astype(">i8", "C")
        .view("S16")
        .ravel()
    )
