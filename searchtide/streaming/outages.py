"""Monitor the null-result rate of store searches to detect search outages within hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import DataStreamWriter

from searchtide.functions.funnel import NO_RESULTS, STORE_SEARCH
from searchtide.marts.searches import normalise_searches
from searchtide.operators.combine import aggregate
from searchtide.operators.lineage import checkpoint
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sinks.target import TableSpec, Target
from searchtide.sinks.upsert import upsert
from searchtide.sources.tables import Sources
from searchtide.streaming.job import StreamJob, build_idempotent_writer
from searchtide.streaming.replay import replay
from searchtide.streaming.sessions import flag_first_occurrences

LIVE_NULL_RATE = TableSpec("live_null_result_rate", day_column="dte")

WINDOW_LENGTH, WINDOW_SLIDE = "3 hours", "1 hour"

_GROUP_KEYS = ["window_start", "platform"]
_COUNT_CONDITIONS = {
    "store_search_sessions": "true",
    "store_search_null_sessions": NO_RESULTS,
}


def _update_null_rate(
    sources: Sources, target: Target, rules: Rules
) -> DataStreamWriter:
    """Build the writer that upserts null-result rates.

    The state store tracks each window's sessions, so each batch adds only new ones.
    """
    table = target.table(LIVE_NULL_RATE)
    windowed = (
        normalise_searches(sources["search_facts"], rules)
        .filter(f"{STORE_SEARCH} AND search_id IS NOT NULL")
        .withColumn(
            "window", window("search_event_start_ts", WINDOW_LENGTH, WINDOW_SLIDE)
        )
        .selectExpr("*", "window.start AS window_start")
    )

    def write_batch(increments: DataFrame, batch_id: int) -> None:
        upsert(
            table,
            checkpoint(_aggregate_null_rate(increments)),
            [*_GROUP_KEYS, "dte"],
            _aggregate_null_rate,
            batch_id=batch_id,
        )

    return build_idempotent_writer(
        flag_first_occurrences(windowed, _GROUP_KEYS, _COUNT_CONDITIONS),
        table,
        write_batch,
        "update",
    )


def _aggregate_null_rate(counts: DataFrame) -> DataFrame:
    return aggregate(
        counts, _GROUP_KEYS, {name: f"sum({name})" for name in _COUNT_CONDITIONS}
    ).selectExpr(
        "*",
        "try_divide(store_search_null_sessions, store_search_sessions) AS null_rate",
        "CAST(window_start AS date) AS dte",
    )


NULL_RATE_JOB = StreamJob(
    "null_result_rate", ("search_facts",), _update_null_rate, LIVE_NULL_RATE.read
)


def stream_null_result_rate(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay searches as a stream and return null-result rates per platform and sliding window."""
    return replay(NULL_RATE_JOB, spark, data_dir, rules).drop("dte")
