"""Tests that merges, upserts, backfills and archiving are correct, idempotent and incremental."""

from datetime import date, datetime, timedelta

import pytest

from searchtide import Rules, Sources, Target
from searchtide.marts.dashboard import DASHBOARD_KEYS
from searchtide.plans import incremental, running_usage
from searchtide.plans.changes import dashboard_change_feed
from searchtide.plans.current_rows import upsert_search_facts, upsert_term_scores
from searchtide.plans.history import (
    archive_roll_forward,
    backfill_dashboard,
    dashboard_backfill,
    roll_archive_forward,
)
from searchtide.plans.incremental import (
    merge_buckets,
    merge_dashboard,
    merge_usage,
    volume_bucket_incremental,
)
from searchtide.plans.landing import EVENT_TIME_COLUMNS, land_sources
from tests.made_up import NOON, make_checkout, search, make_visit, write_tables
from tests.support import (
    spy_on_table_scans,
    assert_same_rows,
    spy_on_row_counts,
    query_expected_rows,
    get_query_plan,
    collect_records,
)

MARCH = datetime(2024, 3, 1)
DAYS = [NOON + timedelta(days=offset) for offset in range(3)]
MERGE_FUNCTIONS = {
    "search_usage_daily": merge_usage,
    "search_volume_bucket": merge_buckets,
    "search_dashboard": merge_dashboard,
}


def get_last_written_days(table):
    return table.version.builds[-1].days


def test_usage_merge_rewrites_only_partition_with_late_search(spark, tmp_path, target):
    source_dir = write_tables(
        tmp_path,
        daily_visitors=[make_visit(event_date=day.date()) for day in DAYS],
        search_facts=[search(), search(search_event_start_ts=DAYS[1], loaded_at=MARCH)],
        usage_archive=[{"dte": DAYS[1].date()}],
    )
    sources = Sources.from_folder(spark, source_dir)
    merge_usage(sources, target, loaded_before=MARCH)
    table = merge_usage(sources, target)
    assert get_last_written_days(table) == {DAYS[1].date()}
    assert_same_rows(
        table.read(), query_expected_rows(source_dir, "search_usage_daily")
    )
    assert merge_usage(sources, target).version.number == 2


def test_dashboard_merge_rewrites_only_partitions_with_newly_scored_term(
    spark, tmp_path, target
):
    terms = dict(zip(DAYS, ["pizza", "kibble", "pizza"]))
    source_dir = write_tables(
        tmp_path,
        search_facts=[
            search(search_event_start_ts=day, search_term=terms[day]) for day in DAYS
        ],
        term_scores=[{"search_term": "Kibble", "pet_score": 1.0, "loaded_at": MARCH}],
    )
    sources = Sources.from_folder(spark, source_dir)
    merge_dashboard(sources, target, loaded_before=MARCH)
    table = merge_dashboard(sources, target)
    assert get_last_written_days(table) == {DAYS[1].date()}
    assert_same_rows(table.read(), query_expected_rows(source_dir, "search_dashboard"))
    assert merge_dashboard(sources, target).version.number == 2


def test_dashboard_merge_scans_searches_once_plus_load_time_lookup(
    spark, awkward, awkward_dir, target, monkeypatch
):
    scans = spy_on_table_scans(monkeypatch, spark, "search_facts")
    merge_dashboard(awkward, target, loaded_before=MARCH)
    table = merge_dashboard(awkward, target)
    assert scans == ["collect", "checkpoint"] * 2
    assert_same_rows(table.read(), query_expected_rows(awkward_dir, "search_dashboard"))


def test_dashboard_merge_catches_up_to_bucket_watermark(spark, tmp_path, target):
    null_rows = [
        search(loaded_at=DAYS[1], **{col: None}) for col in ("search_term", "device_id")
    ]
    excluded_row = search(search_type=None, loaded_at=MARCH)
    source_dir = write_tables(
        tmp_path, search_facts=[search(), *null_rows, *null_rows, excluded_row]
    )
    sources = Sources.from_folder(spark, source_dir)
    merge_dashboard(sources, target, loaded_before=DAYS[1])
    merge_buckets(sources, target)
    assert_same_rows(
        merge_dashboard(sources, target).read(),
        query_expected_rows(source_dir, "search_dashboard"),
    )
    for spec in (incremental.COUNTED_SESSIONS, incremental.DASHBOARD_SEARCHES):
        assert target.table(spec).properties["loaded_until"] == {
            "search_facts": MARCH.isoformat()
        }


@pytest.mark.parametrize("name", MERGE_FUNCTIONS)
def test_merges_late_rows_with_already_processed_load_time(
    spark, tmp_path_factory, target, name
):
    initial_tables = {
        "search_facts": [search()],
        "daily_visitors": [make_visit(loaded_at=MARCH)],
    }
    updated_tables = {
        "search_facts": [search(), search(session_id="same load")],
        "daily_visitors": [
            make_visit(loaded_at=MARCH),
            make_visit(loaded_at=MARCH, device_id="other"),
        ],
        "attribution_events": [make_checkout()],
        "term_scores": [{"search_term": "pizza", "rx_score": 1.0, "loaded_at": NOON}],
    }
    for tables in (initial_tables, updated_tables, updated_tables):
        source_dir = write_tables(tmp_path_factory.mktemp("loads"), **tables)
        table = MERGE_FUNCTIONS[name](Sources.from_folder(spark, source_dir), target)
        assert_same_rows(table.read(), query_expected_rows(source_dir, name))
    assert table.version.number == 2


def test_late_search_recomputes_only_affected_cell_and_device_without_reading_old_partitions(
    spark, tmp_path, target, monkeypatch
):
    initial_searches = [
        search(device_id=f"d{n}", search_term=f"term {n % 10}") for n in range(50)
    ]
    late_search = search(
        device_id="d3", search_term="term 3", session_id="late", loaded_at=MARCH
    )
    visits = [make_visit(device_id=f"d{n}") for n in range(50)]
    source_dir = write_tables(
        tmp_path,
        search_facts=[*initial_searches, search(loaded_at=DAYS[2]), late_search],
        daily_visitors=[*visits, make_visit(loaded_at=DAYS[2])],
    )
    sources = land_sources(
        Sources.from_folder(spark, source_dir), Target(spark, f"{tmp_path}/landed")
    )
    for merge in (merge_usage, merge_dashboard):
        merge(sources, target, loaded_before=MARCH)
    old_partition_files = list(
        tmp_path.glob(f"landed/*/load_date={NOON.date()}/part-*")
    )
    assert len(old_partition_files) == 2
    for file in old_partition_files:
        file.write_text("deliberately corrupted, so that reading it fails")

    device_counts = spy_on_row_counts(
        monkeypatch, running_usage, "usage_subtotals", argument=1
    )
    cell_counts = spy_on_row_counts(monkeypatch, incremental, "dashboard_rows")
    for name in ("search_usage_daily", "search_dashboard"):
        assert_same_rows(
            MERGE_FUNCTIONS[name](sources, target).read(),
            query_expected_rows(source_dir, name),
        )
    assert (device_counts, cell_counts) == ([1, 2], [6])


def test_landing_overlapping_batches_does_not_duplicate_or_drop_rows(awkward, target):
    noon = MARCH + timedelta(hours=12)
    for since, before in ((None, noon), (MARCH, None), (None, noon)):
        landed = land_sources(awkward, target, since, before)
    for name in EVENT_TIME_COLUMNS:
        assert_same_rows(landed[name], collect_records(awkward[name]))


def test_change_feed_matches_diff_between_snapshots(spark, awkward_dir):
    def build_snapshot(**filters):
        rows = query_expected_rows(awkward_dir, "computed_dashboard", **filters)
        return {tuple(row[key] for key in DASHBOARD_KEYS): row for row in rows}

    load_filter = "loaded_at < '2024-03-01'"
    old = build_snapshot(search_facts=load_filter, term_scores=load_filter)
    new = build_snapshot()
    expected = [
        {"change_type": "delete", **old[key]} for key in old.keys() - new.keys()
    ]
    for key, row in new.items():
        if old.get(key) != row:
            expected.append(
                {"change_type": "update" if key in old else "insert", **row}
            )
    assert {row["change_type"] for row in expected} >= {"insert", "delete"}
    assert_same_rows(dashboard_change_feed(spark, awkward_dir), expected)


@pytest.mark.usefixtures("no_broadcast")
def test_relabelling_shuffles_rows_and_labels_once_each(awkward, target, capsys):
    df = merge_dashboard(awkward, target).read_computed()
    relabelled_df = incremental.relabel(
        df, target.table(incremental.DASHBOARD_LABELS).read()
    )
    assert get_query_plan(relabelled_df, capsys).count("Exchange hashpartitioning") == 2
    assert_same_rows(relabelled_df, collect_records(df))


def test_merge_recomputes_partitions_backfilled_with_different_scores(
    spark, tmp_path, target
):
    source_dir = write_tables(tmp_path, search_facts=[search()])
    sources = Sources.from_folder(spark, source_dir)
    merge_dashboard(sources, target)
    scores_df = spark.createDataFrame(
        [("pizza", *[1.0] * 7, NOON)], sources["term_scores"].schema
    )
    backfill_dashboard(
        sources.replacing(term_scores=scores_df), target, NOON.date(), NOON.date()
    )
    table = merge_dashboard(sources, target, loaded_before=MARCH)
    assert_same_rows(table.read(), query_expected_rows(source_dir, "search_dashboard"))


def test_bucket_merge_includes_previous_values(spark, awkward_dir):
    initial_rows = query_expected_rows(
        awkward_dir, "search_volume_bucket", search_facts="loaded_at < '2024-03-01'"
    )
    previous = {row["search_term"]: row for row in initial_rows}
    expected = [
        {
            **row,
            "previous_sessions": previous.get(row["search_term"], {}).get(
                "search_sessions"
            ),
            "previous_bucket": previous.get(row["search_term"], {}).get(
                "volume_bucket"
            ),
        }
        for row in query_expected_rows(awkward_dir, "search_volume_bucket")
    ]
    assert_same_rows(volume_bucket_incremental(spark, awkward_dir), expected)


def test_bucket_merge_requires_only_new_searches_and_recovers_from_failure(
    awkward, awkward_dir, target, monkeypatch
):
    merge_buckets(awkward, target, loaded_before=MARCH)
    new_batch = awkward.loaded(["search_facts"], since=MARCH)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(incremental, "add_sessions", lambda *args: 1 / 0)
        merge_buckets(new_batch, target, loaded_before=datetime(2024, 3, 15))
    table = merge_buckets(new_batch, target)
    assert_same_rows(
        table.read(), query_expected_rows(awkward_dir, "search_volume_bucket")
    )
    assert merge_buckets(new_batch, target).version.number == 2


def test_merge_runs_full_refresh_when_rules_change(awkward, awkward_dir, target):
    merge_buckets(awkward, target, Rules(experience="Primary"))
    table = merge_buckets(awkward, target)
    assert_same_rows(
        table.read(), query_expected_rows(awkward_dir, "search_volume_bucket")
    )


def test_backfill_preserves_buckets_and_out_of_range_days(
    spark, awkward, awkward_dir, target
):
    load_filter = "loaded_at < '2024-02-01'"
    in_range = "dte BETWEEN '2024-01-25' AND '2024-02-07'"
    published = query_expected_rows(
        awkward_dir, "search_volume_bucket", search_facts=load_filter
    )
    buckets = {row["search_term"]: row["volume_bucket"] for row in published} | {
        None: None
    }
    recomputed = query_expected_rows(awkward_dir, "computed_dashboard", in_range)
    expected = [
        *query_expected_rows(
            awkward_dir,
            "computed_dashboard",
            f"NOT {in_range}",
            search_facts=load_filter,
        ),
        *(
            {**row, "volume_bucket": buckets.get(row["search_term"])}
            for row in recomputed
        ),
        *query_expected_rows(awkward_dir, "search_dashboard", search_facts="false"),
    ]
    assert_same_rows(
        dashboard_backfill(spark, awkward_dir, target_dir=target.folder.path), expected
    )
    rerun_table = backfill_dashboard(
        awkward, target, date(2024, 1, 25), date(2024, 2, 7)
    )
    assert_same_rows(rerun_table.read(), expected)


def test_backfill_requires_valid_date_range_and_existing_dashboard(awkward, target):
    with pytest.raises(ValueError, match="before it begins"):
        backfill_dashboard(awkward, target, date(2024, 1, 2), date(2024, 1, 1))
    with pytest.raises(FileNotFoundError):
        backfill_dashboard(awkward, target, date(2024, 1, 1), date(2024, 1, 2))


def test_archive_roll_forward_and_cutoff_persist_across_runs(
    spark, awkward, awkward_dir, target
):
    cutoff_filter = "search_event_start_ts >= '2024-01-01'"
    expected = [
        *query_expected_rows(awkward_dir, "search_dashboard", "dte < '2024-01-01'"),
        *query_expected_rows(
            awkward_dir, "computed_dashboard", search_facts=cutoff_filter
        ),
    ]
    for _ in range(2):
        result_df = archive_roll_forward(
            spark, awkward_dir, target_dir=target.folder.path
        )
        assert_same_rows(result_df, expected)
    assert_same_rows(merge_dashboard(awkward, target).read(), expected)
    with pytest.raises(ValueError, match="cannot move back"):
        roll_archive_forward(awkward, target, date(2023, 12, 1))


@pytest.mark.parametrize(
    ("source", "upsert"),
    [("term_scores", upsert_term_scores), ("search_facts", upsert_search_facts)],
)
def test_upserts_are_order_independent_and_idempotent(
    awkward, awkward_dir, target, source, upsert
):
    early_df = awkward.loaded([source], before=MARCH)[source]
    late_df = awkward.loaded([source], since=MARCH)[source]
    for batch_df in (late_df, early_df, early_df):
        table = upsert(batch_df, target)
    expected = query_expected_rows(awkward_dir, f"{source}_upsert")
    assert set(awkward[source].columns) <= set(table.read().columns)
    assert_same_rows(table.read().select(*expected[0]), expected)
