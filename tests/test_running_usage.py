"""Test that incremental usage counts are exact and need few scans of previously stored events."""

import re

import pytest

from searchtide import Rules, Sources
from searchtide.plans.running_usage import IncrementalUsage, usage_events
from searchtide.streaming.marts import LIVE_USAGE, USAGE_JOB
from tests.made_up import make_checkout, search, make_visit, write_table, write_tables
from tests.support import (
    assert_same_rows,
    query_expected_rows,
    get_query_plan,
    settings,
)


def test_batch_scans_stored_events_three_times(
    spark, empty_dir, tmp_path, target, monkeypatch, capsys
):
    def run_batch(batch_id, **tables):
        for name in USAGE_JOB.streamed:
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            write_table(
                tmp_path / f"{name}.parquet/{batch_id}.parquet",
                name,
                tables.get(name, []),
            )
        sources = Sources.from_folder(spark, empty_dir).streaming(
            USAGE_JOB.streamed, str(tmp_path)
        )
        USAGE_JOB.start(sources, target).awaitTermination()

    run_batch(0, daily_visitors=[make_visit()], search_facts=[search()])
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(get_query_plan(df, capsys))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan_and_checkpoint)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        run_batch(1, search_facts=[search(session_id="later")])
    scans = [
        plan for plan in plans for _ in re.findall(r"FileScan .*_events/builds", plan)
    ]
    assert len(scans) == 3
    # Range partitioning samples its input, which runs the upstream plan twice.
    assert not any("rangepartitioning" in plan for plan in scans)
    assert USAGE_JOB.read(target).select("search_sessions").collect() == [(2,)]


@pytest.mark.parametrize("unpublished", [None, 1])
def test_handles_id_collisions_nulls_and_duplicates_in_late_batches(
    spark, tmp_path_factory, target, unpublished
):
    # These rows are constructed so that devices d and ad collide on one ID, and ad and bad on another.
    first_collision = [
        search(),
        search(search_term="pizz", device_id="ad", is_search_clicked=1),
    ]
    second_collision = [
        search(search_term="keb", device_id="ad"),
        search(search_term="ke", device_id="bad"),
    ]
    null_key_rows = [
        search(device_id=None),
        search(session_id=None),
        search(search_term=None),
    ]
    batches = [
        {
            "search_facts": [first_collision[0], *second_collision, *null_key_rows],
            "daily_visitors": [
                make_visit(device_id=device) for device in ("d", "ad", None)
            ],
        },
        {
            "daily_visitors": [
                make_visit(device_id="bad"),
                make_visit(device_id=None, platform="web"),
            ]
            * 2
        },
        {
            "search_facts": first_collision + null_key_rows,
            "attribution_events": [make_checkout(device_id="ad")],
        },
        {},
    ]
    usage = IncrementalUsage(target, LIVE_USAGE)
    all_rows_by_table = {}
    for batch_id, tables in enumerate(batches):
        folder = write_tables(tmp_path_factory.mktemp("batch"), **tables)
        added = usage.events.add(
            usage_events(Sources.from_folder(spark, folder), Rules())
        )
        if batch_id != unpublished:
            usage.publish(added=added)
        for name, rows in tables.items():
            all_rows_by_table.setdefault(name, []).extend(rows)
    folder = write_tables(tmp_path_factory.mktemp("all"), **all_rows_by_table)
    assert_same_rows(usage.table.read(), query_expected_rows(folder, "computed_usage"))
