"""Interleave sources into a single training order using time-varying mixture weights.

A source's schedule is a piecewise linear function, defined by its weights at evenly spaced points
from the start of training (0) to the end (1). The total area under the schedule determines how many
tokens the source contributes, and the cumulative area determines how many are consumed by a given
point. A document's position is the point at which that cumulative count reaches its midpoint.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from searchtide.llm.arrays import to_matrix
from searchtide.llm.frames import pack, read_table, get_shuffle_partitions, unpack
from searchtide.llm.words import word_count
from searchtide.operators.combine import aggregate
from searchtide.operators.lineage import stage
from searchtide.operators.lookup import lookup

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class Curriculum:
    """A mixture of `documents` (`doc_id`, `source`) weighted by `schedules` (`source`, `schedule`).

    Each source is read in a seeded random order, over multiple epochs if needed, until its token
    target is met to within half a document. Documents are never split. The result is independent
    of partitioning.

    Null is treated as a regular source. A source with a missing or all-zero schedule contributes
    nothing, and if a source has multiple schedules, the maximum is used. Zero-size documents, such
    as null and empty texts, are never sampled. Duplicate rows and rows with a null id are treated
    as separate documents. Other columns pass through unless an added column has the same name.

    Args:
        documents: the input corpus.
        schedules: an array of non-negative weights per source. A single weight is a constant.
        size: the token count of a document; defaults to the word count of its `text`.
        budget: the size of the mixture as a multiple of the corpus size.
        max_epochs: the maximum number of times a document is sampled. Any resulting shortfall is
            redistributed to the other sources by weight.
        seed: the random seed for the order within each source.

    Attributes:
        targets: one row per `source`, with its `schedule`, `source_size` and token `target`.
    """

    def __init__(
        self,
        documents: DataFrame,
        schedules: DataFrame,
        size: Column | None = None,
        budget: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ) -> None:
        if budget < 0 or max_epochs < 1:
            raise ValueError(
                "The budget must not be negative, and at least one epoch is needed"
            )
        size = word_count("text") if size is None else size
        # Bucket each source by the leading bits of its sort key into many more slices than tasks.
        # Running totals then need only one slice, or the per-slice totals, in a single partition.
        slice_bits = (8 * get_shuffle_partitions(documents)).bit_length()
        packed = pack(
            documents,
            doc_id=col("doc_id"),
            source=col("source"),
            size=greatest(size.cast("long"), lit(0)),
            draw=xxhash64(lit(seed), "doc_id"),
        ).selectExpr(
            "*", f"struct(source, shiftright(draw, {64 - slice_bits}) AS part) AS slice"
        )
        slices = stage(aggregate(packed, ["slice"], {"tokens": "sum(size)"}))
        slices = slices.select("*", "slice.source")
        self.targets = stage(_allocate_budget(slices, schedules, budget, max_epochs))

        slice_offset = f"sum(tokens) OVER (PARTITION BY source ORDER BY slice.part {_PRECEDING_ROWS_FRAME})"
        slice_starts = slices.selectExpr(
            "source", "slice", f"coalesce({slice_offset}, 0) AS slice_start"
        )
        slice_targets = lookup(
            slice_starts, self.targets, ["source"], null_safe=True
        ).drop("source")
        doc_offset = f"sum(size) OVER (PARTITION BY slice ORDER BY draw, doc_id, size {_PRECEDING_ROWS_FRAME})"
        midpoint = f"slice_start + coalesce({doc_offset}, 0) + size / 2"
        epochs = f"least(ceil((target - middle) / source_size), {max_epochs})"
        self._rows = (
            packed.join(slice_targets, "slice")
            .selectExpr("*", f"{midpoint} AS middle")
            .selectExpr("*", f"if(size = 0, 0, int({epochs})) AS epochs")
        )

    def training_order(self, annotate: bool = True) -> DataFrame:
        """Return one row per sampled document and epoch, range-sorted by training position.

        If `annotate` is set, add the zero-based `epoch` and the `position`, from 0 to 1.
        """
        epoch = explode(expr("sequence(0, epochs - 1)"))
        sampled = self._rows.filter("epochs > 0").withColumn("epoch", epoch)
        token_fraction = expr("(middle + epoch * source_size) / target")
        positioned = sampled.withColumn(
            "position", schedule_quantile(col("schedule"), token_fraction)
        )
        extra_columns = ("epoch", "position") if annotate else ()
        return unpack(positioned.orderBy("position", "doc_id", "epoch"), *extra_columns)


def schedule_quantile(schedule: Column, fraction: Column) -> Column:
    """Return the training position at which a schedule has consumed `fraction` of its tokens."""

    @arrow_udf("double")
    def compute_quantiles(schedules: pa.Array, fractions: pa.Array) -> pa.Array:
        lengths = schedules.value_lengths().to_numpy()
        positions = np.zeros(len(fractions))
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            positions[rows] = _inverse_cdf(
                to_matrix(schedules.take(rows), length), fractions.to_numpy()[rows]
            )
        return pa.array(positions)

    return compute_quantiles(schedule, fraction)


def build_ramped_schedules(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Build linear schedules that share an initial weight and average to the given weights.

    Weights are assigned round-robin to the sources, sorted by name with nulls last.
    """
    weight_index = (
        f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(weights)}"
    )
    weight = lit([float(w) for w in weights])[expr(weight_index)]
    initial_weight = lit(float(min(weights)))
    sources = documents.select("source").distinct()
    return sources.withColumn(
        "schedule", array(initial_weight, 2 * weight - initial_weight)
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's sampled word count and positions for mean weights 5, 2, 1.

    Usage is tracked per input row, even if its id is duplicated or null.
    """
    documents = read_table(spark, sf_dir, "documents")
    doc_sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    # Materialize the row ids so they stay stable across downstream tasks and retries.
    doc_sizes = stage(doc_sizes.withColumn("row_id", monotonically_increasing_id()))
    curriculum = Curriculum(doc_sizes, build_ramped_schedules(doc_sizes), col("size"))
    usage = aggregate(
        curriculum.training_order(),
        ["row_id"],
        {"taken": "sum(size)", "positions": "sort_array(collect_list(position))"},
    )
    with_targets = lookup(doc_sizes, curriculum.targets, ["source"], null_safe=True)
    return with_targets.join(usage, "row_id", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "array_min(positions) AS first_position",
        "array_max(positions) AS last_position",
    )


def _allocate_budget(
    slices: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the token budget by schedule area. The windows process only one row per source.

    For each k, assume the first k sources to run out are capped at capacity and the others split
    the remainder. Every incorrect k underestimates the tokens per unit weight, so the maximum of
    these rates is the correct one.
    """
    validated_schedule = (
        "if(exists(schedule, w -> w IS NULL OR w < 0 OR w >= double('inf')),"
        " raise_error('Weights must be finite and not negative'), schedule)"
    )
    padded_schedule = "if(size(schedule) = 1, concat(schedule, schedule), schedule)"
    endpoint_mean = "(get(schedule, 0) + try_element_at(schedule, -1)) / 2"
    area = f"(aggregate(schedule, 0D, (total, w) -> total + w) - {endpoint_mean}) / (size(schedule) - 1)"
    as_doubles = schedules.selectExpr(
        "source", "CAST(schedule AS array<double>) AS schedule"
    )
    source_weights = (
        aggregate(as_doubles, ["source"], {"schedule": f"max({validated_schedule})"})
        .selectExpr("source AS scheduled", f"{padded_schedule} AS schedule")
        .selectExpr("*", f"{area} AS weight")
    )
    source_sizes = aggregate(slices, ["source"], {"source_size": "sum(tokens)"})
    capacity = f"{max_epochs} * source_size"
    exhaustion_order = f"ORDER BY try_divide({capacity}, weight) NULLS LAST, source"
    remaining_tokens = (
        f"{float(budget)}D * sum(source_size) OVER ()"
        f" - coalesce(sum({capacity}) OVER ({exhaustion_order} {_PRECEDING_ROWS_FRAME}), 0)"
    )
    remaining_weight = (
        f"sum(weight) OVER (ORDER BY try_divide({capacity}, weight) DESC, source DESC)"
    )
    return (
        source_sizes.join(source_weights, expr("source <=> scheduled"), "left")
        .selectExpr(
            "*",
            f"{remaining_tokens} AS tokens_left",
            f"{remaining_weight} AS weight_left",
        )
        .selectExpr(
            "*", "max(if(weight > 0, tokens_left / weight_left, 0)) OVER () AS rate"
        )
        .selectExpr(
            "source",
            "schedule",
            "source_size",
            f"least(double({capacity}), rate * coalesce(weight, 0)) AS target",
        )
    )


def _inverse_cdf(weights: np.ndarray, fractions: np.ndarray) -> np.ndarray:
    """Find each row's segment by cumulative area, then solve that segment's quadratic."""
    areas = (weights[:, :-1] + weights[:, 1:]) / 2
    cumulative_areas = np.cumsum(areas, axis=1)
    target_areas = np.clip(fractions, 0, 1) * cumulative_areas[:, -1]
    rows = np.arange(len(fractions))
    segments = (cumulative_areas < target_areas[:, None]).sum(axis=1)
    residual = target_areas - (cumulative_areas - areas)[rows, segments]
    start = weights[rows, segments]
    end = weights[rows, segments + 1]
    weight_at_target = np.sqrt(np.maximum(start**2 + 2 * (end - start) * residual, 0))
    offsets = np.divide(
        2 * residual,
        start + weight_at_target,
        out=np.zeros(len(residual)),
        where=residual > 0,
    )
    return (segments + np.minimum(offsets, 1)) / areas.shape[1]
