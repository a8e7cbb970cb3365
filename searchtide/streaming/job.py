"""Shared streaming job logic: starting, resuming and exactly-once output."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sinks.table import Table
from searchtide.sinks.target import Target
from searchtide.sources.tables import Sources

# A running stream cleans up its own output once it is this many versions out of date.
RETAINED_VERSIONS = 12


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition.

    Attributes:
        name: the name of the job's checkpoint directory in the target.
        streamed: the source tables read as streams; the others are static.
        define: builds the stream writer from sources, target and rules.
        read: reads the job's output from a target.
    """

    name: str
    streamed: tuple[str, ...]
    define: Callable[[Sources, Target, Rules], DataStreamWriter]
    read: Callable[[Target], DataFrame]

    def start(
        self,
        sources: Sources,
        target: Target,
        rules: Rules = DEFAULT_RULES,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the job or resume it from its checkpoint.

        `sources` must provide the `streamed` tables as streams. `every` is the trigger interval,
        such as "10 minutes". If it is omitted, the job processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint_dir = target.folder / "_streams" / self.name
        target.expose()
        writer = self.define(sources, target, rules)
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir.path)


def build_idempotent_writer(
    changes: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls `write_batch` for each micro-batch not yet committed to `table`.

    `write_batch` must commit the `batch_id` table property together with its rows, so that a batch
    Spark retries after a failure is detected and not written twice.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # Spark only saves state when a batch is consumed, so evaluate committed batches too.
            batch.count()
            if not _is_batch_committed(table, batch_id):
                write_batch(batch, batch_id)
                table.tidy(RETAINED_VERSIONS)
        finally:
            batch.unpersist()

    return changes.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def _is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the micro-batch has already been committed to the table."""
    last_batch_id = table.properties.get("batch_id", -1)
    if last_batch_id not in (batch_id - 1, batch_id):
        raise RuntimeError(
            f"The stream is at batch {batch_id} but its table at batch {last_batch_id}: another job"
            " has replaced the table, or the stream's saved progress was lost"
        )
    return last_batch_id == batch_id
