"""Streaming jobs for search-attributed orders and search-to-checkout matches."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.streaming import DataStreamWriter

from searchtide.functions.dates import interval_literal, time_bucket
from searchtide.marts.attribution import (
    get_checkouts_with_stores,
    aggregate_order_gmv,
    get_search_checkouts,
)
from searchtide.marts.searches import normalise_searches
from searchtide.operators.combine import aggregate, union_all
from searchtide.operators.lineage import checkpoint
from searchtide.operators.lookup import KeyBloomFilter, fits_broadcast, lookup_many
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sinks.ledger import Ledger
from searchtide.sinks.target import TableSpec, Target
from searchtide.sinks.upsert import upsert
from searchtide.sources.tables import Sources
from searchtide.streaming.job import StreamJob, build_idempotent_writer
from searchtide.streaming.replay import replay

LIVE_ORDERS = TableSpec("live_attributed_orders", day_column="event_date")
# Partitioned by search date. A pair appears in two partitions only if both events were logged
# again on another day.
LIVE_MATCHES = TableSpec("live_search_to_checkout", day_column="dte")
# A narrow projection of searches and checkouts, retained for matching with later arrivals.
SESSION_EVENTS = TableSpec("live_session_events", day_column="dte", internal=True)
_ORDER_VALUES_PATH = "_state/order_values"

# Attribution window: the maximum delay between a search and a checkout in the same session.
CHECKOUT_WINDOW = timedelta(hours=1)

_SESSION_KEY = ["device_id", "session_id"]
_MATCH_KEY = ("search_event_id", "attribution_event_id")
_DATED_MATCH_KEY = (*_MATCH_KEY, "dte")
_WINDOW_INTERVAL = interval_literal(CHECKOUT_WINDOW)
_SLOT_EXPR = time_bucket("moment", CHECKOUT_WINDOW)
_SLOT_KEY = [*_SESSION_KEY, _SLOT_EXPR]


def _update_orders(sources: Sources, target: Target, rules: Rules) -> DataStreamWriter:
    """Build the writer that upserts attributed orders.

    The state store holds each order's GMV, events and dates, so batches need no lookups.
    """
    table = target.table(LIVE_ORDERS)
    orders = aggregate(
        union_all(
            [
                get_checkouts_with_stores(sources, rules),
                _stream_order_value_changes(sources, target),
            ]
        ),
        ["order_uuid"],
        {
            "first_event_time": "min(conversion_event_time)",
            "event_date": "min(event_date)",
            "features": "CAST(size(collect_set(product_feature)) AS bigint)",
            "gmv": "max_by(gmv, valued_at)",
            "is_vertical": "count(new_vertical_store_id) > 0",
            "days": "collect_set(event_date)",
        },
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed_orders = batch.filter("order_uuid IS NOT NULL")
        affected_days = table.days_of(
            changed_orders.selectExpr("explode(days) AS event_date")
        )
        rows = changed_orders.drop("days")
        if table.exists():
            # Using the batch twice in one plan would bypass its cache and update the state again.
            keys = checkpoint(changed_orders.select("order_uuid"))
            # The join key is unique on both sides, so no skew detection is needed.
            keys = broadcast(keys) if fits_broadcast(keys) else keys
            unchanged_orders = table.read_computed(affected_days).join(
                keys, "order_uuid", "left_anti"
            )
            rows = rows.unionByName(unchanged_orders)
        table.replace_days(rows, affected_days, batch_id=batch_id)

    return build_idempotent_writer(
        orders.filter("features > 0"), table, write_batch, "update"
    )


def _stream_order_value_changes(sources: Sources, target: Target) -> DataFrame:
    """Append order values that are new or changed since the last start and read them as a stream."""
    folder = target.folder / _ORDER_VALUES_PATH
    values = aggregate_order_gmv(sources["deliveries"]).selectExpr(
        "*", "now() AS valued_at"
    )
    if folder.names():
        stored_values = sources.spark.read.schema(values.schema).parquet(folder.path)
        latest_values = aggregate(
            stored_values, ["order_uuid"], {"gmv": "max_by(gmv, valued_at)"}
        )
        is_unchanged = expr("order_uuid = known_order AND gmv <=> known_gmv")
        values = values.join(
            latest_values.toDF("known_order", "known_gmv"), is_unchanged, "left_anti"
        )
    values.write.mode("append").parquet(folder.path)
    return sources.spark.readStream.schema(values.schema).parquet(folder.path)


def _update_matches(sources: Sources, target: Target, rules: Rules) -> DataStreamWriter:
    """Build the writer that upserts search-to-checkout matches.

    Each batch is joined to stored events from the same sessions within an hour or two.
    A stream-stream join would permanently pin each session to one task. Joining per batch allows
    deduplicating first and splitting whichever sessions are currently skewed.
    """
    table = target.table(LIVE_MATCHES)
    ledger = Ledger(target.table(SESSION_EVENTS))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ledger.add(batch)
        last_entry = ledger.accounted_in(table)
        days = ledger.table.days_of(
            _expand_to_candidate_slots(ledger.since(last_entry)).selectExpr(
                "date(moment) AS dte"
            )
        )
        candidates = _filter_match_candidates(ledger.on_days(days))
        nearby_events = KeyBloomFilter(
            _expand_to_candidate_slots(candidates.filter(f"entry > {last_entry}")),
            _SLOT_KEY,
        ).within(candidates)
        matches = checkpoint(
            _match(
                checkpoint(
                    nearby_events.selectExpr("*", f"entry > {last_entry} AS is_new")
                )
            )
        )
        upsert(
            table,
            matches,
            _DATED_MATCH_KEY,
            _deduplicate_matches,
            batch_id=batch_id,
            **ledger.receipt,
        )

    return build_idempotent_writer(
        _build_session_events(sources, rules), table, write_batch
    )


def _expand_to_candidate_slots(events: DataFrame) -> DataFrame:
    """Explode each event into its session key and one timestamp per time slot it could match in."""
    timestamps_expr = (
        f"array(moment - {_WINDOW_INTERVAL}, moment, moment + {_WINDOW_INTERVAL})"
    )
    return events.selectExpr(*_SESSION_KEY, f"explode({timestamps_expr}) AS moment")


def _filter_match_candidates(events: DataFrame) -> DataFrame:
    """Keep all checkouts and the searches that may precede one.

    Most searches have no checkout and can be dropped before the shuffle.
    """
    checkout_slots = events.filter("NOT is_search").selectExpr(
        *_SESSION_KEY, f"explode(array(moment - {_WINDOW_INTERVAL}, moment)) AS moment"
    )
    return KeyBloomFilter(checkout_slots, _SLOT_KEY).within(events)


def _build_session_events(sources: Sources, rules: Rules) -> DataFrame:
    searches = normalise_searches(sources["search_facts"], rules).selectExpr(
        *_SESSION_KEY,
        "search_event_id AS id",
        "search_event_start_ts AS moment",
        "true AS is_search",
    )
    checkouts = get_search_checkouts(sources["attribution_events"], rules).selectExpr(
        "device_id",
        "conversion_event_session_id AS session_id",
        "attribution_event_id AS id",
        "conversion_event_time AS moment",
        "false AS is_search",
    )
    return (
        union_all([searches, checkouts]).dropna().selectExpr("*", "date(moment) AS dte")
    )


def _match(events: DataFrame) -> DataFrame:
    """Join searches to same-session checkouts up to `CHECKOUT_WINDOW` later, if either is new.

    The join key includes a time slot as long as the window. Each checkout probes its own slot and
    the previous one, so it is only compared with nearby searches even in a very long session.
    """
    searches = events.filter("is_search").selectExpr(
        *_SESSION_KEY,
        f"{_SLOT_EXPR} AS slot",
        "is_new AS search_is_new",
        "id AS search_event_id",
        "moment AS searched_at",
        "dte",
    )
    checkouts = events.filter("NOT is_search").selectExpr(
        *_SESSION_KEY,
        f"explode(array({_SLOT_EXPR} - 1, {_SLOT_EXPR})) AS slot",
        "explode(if(is_new, array(true, false), array(true))) AS search_is_new",
        "id AS attribution_event_id",
        "moment AS ordered_at",
    )
    delay_expr = "(ordered_at - searched_at)"
    return (
        lookup_many(searches, checkouts, [*_SESSION_KEY, "slot", "search_is_new"])
        .filter(f"ordered_at >= searched_at AND {delay_expr} <= {_WINDOW_INTERVAL}")
        .selectExpr(
            *_DATED_MATCH_KEY, f"{delay_expr} div INTERVAL '1' SECOND AS delay_seconds"
        )
    )


def _deduplicate_matches(
    matches: DataFrame, key: Sequence[str] = _DATED_MATCH_KEY
) -> DataFrame:
    """Keep the minimum delay per key, as an event re-logged with another time can match twice."""
    return aggregate(matches, key, {"delay_seconds": "min(delay_seconds)"})


ORDERS_JOB = StreamJob(
    "attributed_orders", ("attribution_events",), _update_orders, LIVE_ORDERS.read
)
MATCHES_JOB = StreamJob(
    "search_to_checkout",
    ("search_facts", "attribution_events"),
    _update_matches,
    LIVE_MATCHES.read,
)


def stream_attributed_orders(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay conversion events as a stream and return one row per search-attributed order."""
    return replay(ORDERS_JOB, spark, data_dir, rules)


def stream_search_to_checkout(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay searches and checkouts as streams, matching them by session within an hour."""
    return _deduplicate_matches(replay(MATCHES_JOB, spark, data_dir, rules), _MATCH_KEY)
