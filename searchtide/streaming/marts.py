"""Streaming jobs that maintain the search base, volume bucket and usage tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from searchtide.functions.funnel import ALL_SESSIONS
from searchtide.marts.searches import normalise_searches, build_search_base_rows
from searchtide.marts.usage import USAGE_SOURCES
from searchtide.marts.volume import add_sessions
from searchtide.plans.running_usage import IncrementalUsage, usage_events
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sinks.target import TableSpec, Target
from searchtide.sources.tables import Sources
from searchtide.streaming.job import StreamJob, build_idempotent_writer
from searchtide.streaming.replay import replay
from searchtide.streaming.sessions import flag_first_occurrences

LIVE_BASE = TableSpec("live_search_base", day_column="dte")
LIVE_BUCKETS = TableSpec("live_volume_bucket")
LIVE_USAGE = TableSpec("live_usage_daily", day_column="dte")


def _append_search_base(
    sources: Sources, target: Target, rules: Rules
) -> DataStreamWriter:
    table = target.table(LIVE_BASE)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(batch, table.days_of(batch), batch_id=batch_id)

    return build_idempotent_writer(
        build_search_base_rows(sources, rules), table, write_batch
    )


def _update_buckets(sources: Sources, target: Target, rules: Rules) -> DataStreamWriter:
    """Build the writer that updates the volume buckets.

    The state store tracks sessions already counted, so each batch adds only new ones.
    """
    table = target.table(LIVE_BUCKETS)
    searches = normalise_searches(sources["search_facts"], rules)

    def write_batch(increments: DataFrame, batch_id: int) -> None:
        existing_buckets = table.read() if table.exists() else None
        table.replace(
            add_sessions(existing_buckets, increments, rules), batch_id=batch_id
        )

    increments = flag_first_occurrences(searches, ["search_term"], ALL_SESSIONS)
    return build_idempotent_writer(increments, table, write_batch, "update")


def _update_usage(sources: Sources, target: Target, rules: Rules) -> DataStreamWriter:
    """Build the writer that updates daily usage.

    A visit may arrive weeks before or after its searches, so they are matched through a ledger.
    """
    usage = IncrementalUsage(target, LIVE_USAGE)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        added = usage.events.add(batch)
        usage.publish(added=added, batch_id=batch_id)

    return build_idempotent_writer(
        usage_events(sources, rules), usage.table, write_batch
    )


BASE_JOB = StreamJob(
    "search_base", ("search_facts",), _append_search_base, LIVE_BASE.read
)
BUCKET_JOB = StreamJob(
    "volume_bucket", ("search_facts",), _update_buckets, LIVE_BUCKETS.read
)
USAGE_JOB = StreamJob("usage_daily", USAGE_SOURCES, _update_usage, LIVE_USAGE.read)


def stream_search_base(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay the searches as a stream, appending each to the search base exactly once."""
    return replay(BASE_JOB, spark, data_dir, rules, restart=True)


def stream_volume_bucket(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay the searches as a stream, publishing term volumes and buckets after each batch."""
    return replay(BUCKET_JOB, spark, data_dir, rules, restart=True)


def stream_usage_daily(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay visits, searches and conversions as three streams into the daily usage table."""
    return replay(USAGE_JOB, spark, data_dir, rules, restart=True)
