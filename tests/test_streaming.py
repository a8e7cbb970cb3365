"""Test that streaming jobs retain late data and apply each batch exactly once across failures."""

import os
from dataclasses import replace
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from searchtide import Sources
from searchtide.plans import running_usage
from searchtide.session import SHUFFLE_PARTITIONS_SETTING
from searchtide.sinks.table import Table
from searchtide.streaming import bursts as bursts_module
from searchtide.streaming import checkouts as checkouts_module
from searchtide.streaming.bursts import BURSTS_JOB
from searchtide.streaming.checkouts import MATCHES_JOB, ORDERS_JOB
from searchtide.streaming.marts import BASE_JOB, BUCKET_JOB, LIVE_BUCKETS, USAGE_JOB
from searchtide.streaming.outages import NULL_RATE_JOB
from searchtide.streaming.replay import replay
from tests.made_up import (
    NOON,
    make_checkout,
    search,
    make_visit,
    write_table,
    write_tables,
)
from tests.support import spy_on_row_counts, settings


@pytest.fixture
def feed(spark, empty_dir, tmp_path, target):
    """Return a helper that writes input rows, resumes a job to process them and reads its output."""
    file_ids = count()

    def run_job(job, static_dir=empty_dir, **tables):
        for name in job.streamed:
            folder = tmp_path / "landing" / f"{name}.parquet"
            folder.mkdir(parents=True, exist_ok=True)
            if name in tables:
                write_table(folder / f"{next(file_ids)}.parquet", name, tables[name])
        static_sources = Sources.from_folder(spark, static_dir)
        streaming_sources = static_sources.streaming(
            job.streamed, str(tmp_path / "landing")
        )
        job.start(streaming_sources, target).awaitTermination()
        return job.read(target)

    return run_job


def offset_from_noon(**offset):
    return NOON + timedelta(**offset)


def test_late_search_merges_two_bursts_across_midnight(feed):
    timestamps = [
        NOON,
        offset_from_noon(hours=11, minutes=40),
        offset_from_noon(hours=12, minutes=40),
    ]
    first_batch = [
        search(search_event_id=n, search_event_start_ts=ts)
        for n, ts in enumerate(timestamps)
    ]
    assert feed(BURSTS_JOB, search_facts=first_batch).count() == 3

    late_search = search(
        search_event_id=9, search_event_start_ts=offset_from_noon(hours=12, minutes=10)
    )
    bursts_df = feed(BURSTS_JOB, search_facts=[late_search]).select(
        "burst_start", "burst_end", "searches"
    )
    assert sorted(bursts_df.collect()) == [
        (NOON, NOON, 1),
        (timestamps[1], timestamps[2], 3),
    ]


def test_long_running_burst_has_constant_cost_per_batch(feed, monkeypatch):
    interval_counts = spy_on_row_counts(monkeypatch, bursts_module, "_merge_intervals")
    update_input_counts = spy_on_row_counts(
        monkeypatch, bursts_module, "_grown_bursts", argument=1
    )
    for day in range(3):
        ids = range(72 * day, 72 * day + 72)
        rows = [
            search(
                search_event_id=n,
                search_event_start_ts=offset_from_noon(minutes=20 * n),
            )
            for n in ids
        ]
        bursts_df = feed(BURSTS_JOB, search_facts=rows)
    assert bursts_df.select("burst_start", "searches", "terms").collect() == [
        (NOON, 216, 1)
    ]
    assert (interval_counts, update_input_counts) == ([48, 49, 49], [73, 72, 72])


def test_burst_merge_recovers_from_failure_between_ledger_and_table_writes(
    feed, monkeypatch
):
    feed(
        BURSTS_JOB,
        search_facts=[
            search(),
            search(search_event_start_ts=offset_from_noon(hours=1)),
        ],
    )
    late_search = search(
        search_event_id=2,
        search_term="sushi",
        search_event_start_ts=offset_from_noon(hours=0.5),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="by zero"
    ):
        patch.setattr(Table, "replace_days", lambda *args, **kwargs: 1 / 0)
        feed(BURSTS_JOB, search_facts=[late_search])
    assert feed(BURSTS_JOB).select("searches", "terms").collect() == [(2, 2)]


def test_late_row_reprocesses_only_affected_device_or_session(feed, monkeypatch):
    devices = [f"device {n}" for n in range(30)]
    searches = [
        search(search_event_id=n, device_id=device) for n, device in enumerate(devices)
    ]
    feed(
        USAGE_JOB,
        search_facts=searches,
        daily_visitors=[make_visit(device_id=device) for device in devices],
    )
    feed(MATCHES_JOB)
    subtotal_input_counts = spy_on_row_counts(
        monkeypatch, running_usage, "usage_subtotals", argument=1
    )
    match_input_counts = spy_on_row_counts(monkeypatch, checkouts_module, "_match")
    usage_df = feed(USAGE_JOB, attribution_events=[make_checkout(device_id=devices[7])])
    assert usage_df.select(
        "search_sessions", "daily_search_order_devices"
    ).collect() == [(30, 1)]
    assert feed(MATCHES_JOB).drop("dte").collect() == [(7, 1, 0)]
    assert (subtotal_input_counts, match_input_counts) == ([1, 2], [2])


def test_order_gmv_is_backfilled_from_late_delivery_on_restart(feed, tmp_path, target):
    target.schema = "live"
    feed(ORDERS_JOB, attribution_events=[make_checkout()])
    deliveries = [
        {"delivery_id": n, "order_cart_uuid": f"o{n}", "gov": 500} for n in (1, 2)
    ]
    orders_df = feed(ORDERS_JOB, write_tables(tmp_path, deliveries=deliveries))
    catalog_df = orders_df.sparkSession.table("live.live_attributed_orders")
    assert catalog_df.select("order_uuid", "gmv").collect() == [("o1", 5)]


def test_out_of_order_event_moves_order_to_earlier_date(feed):
    feed(
        ORDERS_JOB,
        attribution_events=[
            make_checkout(conversion_event_time=offset_from_noon(days=40))
        ],
    )
    orders_df = feed(
        ORDERS_JOB, attribution_events=[make_checkout(product_feature="Autocomplete")]
    )
    assert orders_df.collect() == [("o1", NOON, NOON.date(), 2, None, False)]


def test_orders_job_avoids_one_file_per_task_and_date_partition(feed):
    for batch_id in range(2):
        order_timestamps = {
            f"o{batch_id}-{n}": offset_from_noon(days=n % 10) for n in range(200)
        }
        events = [
            make_checkout(order, conversion_event_time=ts)
            for order, ts in order_timestamps.items()
        ]
        orders_df = feed(ORDERS_JOB, attribution_events=events)
    assert orders_df.count() == 400
    assert len(orders_df.inputFiles()) < 10 + int(
        orders_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)
    )


def test_searches_without_checkout_are_filtered_before_join(feed, monkeypatch):
    match_input_counts = spy_on_row_counts(monkeypatch, checkouts_module, "_match")
    unmatched_searches = [
        search(search_event_id=n, session_id=f"idle {n}") for n in range(2, 30)
    ]
    matches_df = feed(
        MATCHES_JOB,
        search_facts=[search(), *unmatched_searches],
        attribution_events=[make_checkout()],
    )
    assert (matches_df.drop("dte").collect(), match_input_counts) == ([(1, 1, 0)], [2])


def test_search_arriving_months_late_still_matches_checkout(feed):
    events = [
        make_checkout(conversion_event_time=ts)
        for ts in (offset_from_noon(hours=1), offset_from_noon(days=90))
    ]
    assert feed(MATCHES_JOB, attribution_events=events).count() == 0
    assert feed(MATCHES_JOB, search_facts=[search()]).drop("dte").collect() == [
        (1, 1, 3600)
    ]


def test_checkout_after_midnight_matches_search_from_earlier_batch(feed):
    feed(
        MATCHES_JOB,
        search_facts=[
            search(search_event_start_ts=offset_from_noon(hours=11, minutes=50))
        ],
    )
    events = [
        make_checkout(conversion_event_time=offset_from_noon(hours=12, minutes=5))
    ] * 2
    assert feed(MATCHES_JOB, attribution_events=events).drop("dte").collect() == [
        (1, 1, 900)
    ]


def test_late_visit_is_credited_with_earlier_activity(feed):
    assert (
        feed(
            USAGE_JOB, search_facts=[search()], attribution_events=[make_checkout()]
        ).count()
        == 0
    )
    usage_df = feed(USAGE_JOB, daily_visitors=[make_visit()])
    assert usage_df.select(
        "search_sessions", "daily_search_order_devices"
    ).collect() == [(1, 1)]


def test_late_zero_result_search_updates_null_rate_without_double_counting(feed):
    feed(NULL_RATE_JOB, search_facts=[search(), search(search_term="sushi")])
    rates_df = feed(NULL_RATE_JOB, search_facts=[search(num_results_on_submission=0)])
    assert (
        rates_df.select("store_search_sessions", "null_rate").collect()
        == [(2, 0.5)] * 3
    )


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_failed_batch_is_counted_exactly_once(feed, monkeypatch, published):
    original_replace = Table.replace

    def failing_replace(table, *args, **kwargs):
        if published:
            original_replace(table, *args, **kwargs)
        raise OSError("made-up crash")

    feed(BUCKET_JOB, search_facts=[search()])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(Table, "replace", failing_replace)
        feed(BUCKET_JOB, search_facts=[search(), search(session_id="second")])
    last_batch = [search(session_id="second"), search(session_id="third")]
    assert feed(BUCKET_JOB, search_facts=last_batch).first().search_sessions == 3


def test_stream_rejects_table_overwritten_by_another_job(feed, target):
    buckets_df = feed(BUCKET_JOB, search_facts=[search()])
    target.table(LIVE_BUCKETS).replace(buckets_df)
    with pytest.raises(StreamingQueryException, match="another job"):
        feed(BUCKET_JOB, search_facts=[search()])


def test_file_with_old_modification_time_is_ingested(feed, tmp_path):
    feed(BUCKET_JOB, search_facts=[search()])
    restored_path = tmp_path / "landing" / "search_facts.parquet" / "restored.parquet"
    write_table(restored_path, "search_facts", [search(session_id="second")])
    os.utime(restored_path, (NOON.timestamp(), NOON.timestamp()))
    assert feed(BUCKET_JOB).first().search_sessions == 2


@pytest.mark.parametrize("files", [3, 9])
def test_replay_streams_partitioned_table_in_place_and_restarts_midway(
    spark, tmp_path, files
):
    write_table(tmp_path / "districts.parquet", "districts", [])
    for load_id in range(files):
        folder = tmp_path / "search_facts.parquet" / f"load={load_id}"
        folder.mkdir(parents=True)
        write_table(
            folder / "rows.parquet", "search_facts", [search(search_event_id=load_id)]
        )
    row_counts_at_start = []

    def define(sources, target, rules):
        assert not target.folder.has("_copies")
        assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "99"
        row_counts_at_start.append(
            BASE_JOB.read(target).count() if row_counts_at_start else 0
        )
        return BASE_JOB.define(sources, target, rules)

    with settings(spark, {SHUFFLE_PARTITIONS_SETTING: "99"}):
        result_df = replay(
            replace(BASE_JOB, define=define), spark, str(tmp_path), restart=True
        )
    assert row_counts_at_start == [0, files // 3]
    assert sorted(row.search_event_id for row in result_df.collect()) == list(
        range(files)
    )
