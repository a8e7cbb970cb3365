"""Sessionize a device's searches into bursts, to measure effort per attempt without session ids.

A burst is stored as an interval with counts. Each batch's intervals are merged into the existing
ones, and only event ids and terms that are new to a burst increment its counts. Searches are not
recounted unless a late search merges bursts, when those of the smaller bursts move to the largest.
"""

from collections.abc import Set
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from searchtide.functions.dates import date_literal, interval_literal, time_bucket
from searchtide.functions.funnel import CONVERTED
from searchtide.marts.searches import normalise_searches
from searchtide.operators.combine import aggregate, union_all
from searchtide.operators.lineage import checkpoint
from searchtide.operators.lookup import KeyBloomFilter, lookup
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sinks.ledger import Ledger
from searchtide.sinks.table import Table
from searchtide.sinks.target import TableSpec, Target
from searchtide.sources.tables import Sources
from searchtide.streaming.job import StreamJob, build_idempotent_writer
from searchtide.streaming.replay import replay

# A burst is keyed by device and `origin`, a timestamp within it that stays fixed as it grows.
LIVE_BURSTS = TableSpec("live_search_bursts", day_column="end_date")
# The event ids and terms already counted for each burst, partitioned by the date of its origin.
BURST_MEMBERS = TableSpec("live_burst_members", day_column="dte", internal=True)

# The maximum inactivity gap within a burst.
BURST_GAP = timedelta(minutes=30)
_GAP_INTERVAL = interval_literal(BURST_GAP)
_BURST_KEY = ["device_id", "origin"]
_SLOT_KEY = ["device_id", "slot"]


def _update_bursts(sources: Sources, target: Target, rules: Rules) -> DataStreamWriter:
    bursts_table = target.table(LIVE_BURSTS)
    ledger = Ledger(target.table(BURST_MEMBERS))
    searches_df = normalise_searches(sources["search_facts"], rules).filter(
        "device_id IS NOT NULL"
    )
    events_df = searches_df.selectExpr(
        "device_id",
        "search_event_start_ts AS moment",
        f"{time_bucket('search_event_start_ts', BURST_GAP)} AS slot",
        "search_event_id",
        "search_term",
        f"{CONVERTED} AS converted",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_days = bursts_table.days_of(
            batch_df.selectExpr("date(moment) AS end_date")
        )
        intervals_df = checkpoint(
            _merge_intervals(
                _build_candidate_intervals(batch_df, batch_days, bursts_table)
            )
        )
        ledger.add(
            checkpoint(
                _get_candidate_members(batch_df, intervals_df, ledger).distinct()
            )
        )
        bursts_df = _grown_bursts(
            intervals_df, ledger.since(ledger.accounted_in(bursts_table))
        )
        days = bursts_table.days_of(
            intervals_df.selectExpr("date(burst_end) AS end_date")
        )
        if bursts_table.exists():
            changed_keys_df = intervals_df.filter("slot IS NULL").select(*_BURST_KEY)
            unchanged_df = lookup(
                bursts_table.read_computed(days),
                changed_keys_df,
                _BURST_KEY,
                "left_anti",
            )
            bursts_df = bursts_df.unionByName(unchanged_df)
        bursts_table.replace_days(bursts_df, days, batch_id=batch_id, **ledger.receipt)

    return build_idempotent_writer(events_df, bursts_table, process_batch)


def _build_candidate_intervals(
    batch_df: DataFrame, batch_days: Set[date], bursts_table: Table
) -> DataFrame:
    """Return one batch interval per device and `slot`, plus existing bursts they may merge with.

    A slot is as long as the gap, so its searches always belong to the same burst. This limits a
    device to 48 intervals per day regardless of its search volume.
    """
    bounds = {
        "burst_start": "min(moment)",
        "burst_end": "max(moment)",
        "origin": "min(moment)",
    }
    slots_df = aggregate(
        batch_df, _SLOT_KEY, {**bounds, "converted": "count_if(converted) > 0"}
    )
    slots_df = slots_df.selectExpr("*", "0L AS searches", "0L AS terms")
    if not (batch_days and bursts_table.exists()):
        return slots_df
    recent_df = bursts_table.read().filter(
        f"end_date >= date({date_literal(min(batch_days))} - {_GAP_INTERVAL})"
    )
    return union_all(
        [
            slots_df,
            KeyBloomFilter(batch_df, ["device_id"]).within(recent_df).drop("end_date"),
        ]
    )


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Return the intervals of bursts affected by the batch, with the surviving origin as `heir`."""
    window_prefix = "PARTITION BY device_id ORDER BY burst_start, slot ROWS BETWEEN UNBOUNDED PRECEDING"
    gap_expr = f"burst_start - max(burst_end) OVER ({window_prefix} AND 1 PRECEDING)"
    burst_window = "OVER (PARTITION BY device_id, burst)"
    return (
        intervals_df.selectExpr(
            "*", f"if({gap_expr} <= {_GAP_INTERVAL}, 0, 1) AS opens"
        )
        .selectExpr("*", f"sum(opens) OVER ({window_prefix} AND CURRENT ROW) AS burst")
        .selectExpr(
            *intervals_df.columns,
            f"max_by(origin, struct(slot IS NULL, searches, origin)) {burst_window} AS heir",
            f"count(slot) {burst_window} > 0 AS is_touched",
        )
        .filter("is_touched")
    )


def _get_candidate_members(
    batch_df: DataFrame, intervals_df: DataFrame, ledger: Ledger
) -> DataFrame:
    """Return the event ids and terms of the batch and merged bursts, keyed by surviving origin."""
    slot_origins_df = intervals_df.filter("slot IS NOT NULL").select(*_SLOT_KEY, "heir")
    candidates_df = (
        lookup(batch_df, slot_origins_df, _SLOT_KEY, "inner")
        .selectExpr("*", "explode(array(true, false)) AS is_id")
        .selectExpr(
            "device_id",
            "heir",
            "if(is_id, search_event_id, NULL) AS search_event_id",
            "if(is_id, NULL, search_term) AS search_term",
        )
    )
    merged_keys_df = intervals_df.filter("slot IS NULL AND origin != heir").select(
        *_BURST_KEY, "heir"
    )
    if days := ledger.table.days_of(merged_keys_df.selectExpr("date(origin) AS dte")):
        reassigned_df = lookup(
            ledger.on_days(days), merged_keys_df, _BURST_KEY, "inner"
        )
        candidates_df = candidates_df.unionByName(
            reassigned_df.select(*candidates_df.columns)
        )
    return candidates_df.withColumnRenamed("heir", "origin").selectExpr(
        "*", "date(origin) AS dte"
    )


def _grown_bursts(intervals_df: DataFrame, new_members_df: DataFrame) -> DataFrame:
    """Aggregate each affected burst, adding its new members to the surviving burst's counts."""
    increments_df = new_members_df.selectExpr(
        *_BURST_KEY,
        "origin AS heir",
        "if(search_event_id IS NULL, 0L, 1L) AS searches",
        "if(search_term IS NULL, 0L, 1L) AS terms",
    )
    measures = {
        "burst_start": "min(burst_start)",
        "burst_end": "max(burst_end)",
        **{
            name: f"sum(if(origin = heir, {name}, 0))" for name in ("searches", "terms")
        },
        "converted": "max(converted)",
        "end_date": "date(max(burst_end))",
    }
    updated_df = aggregate(
        union_all([intervals_df, increments_df]), ["device_id", "heir"], measures
    )
    return updated_df.withColumnRenamed("heir", "origin")


BURSTS_JOB = StreamJob(
    "search_bursts", ("search_facts",), _update_bursts, LIVE_BURSTS.read
)


def stream_search_bursts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay the searches as a stream and sessionize them with a 30-minute inactivity gap."""
    return replay(BURSTS_JOB, spark, data_dir, rules).drop("origin", "end_date")
