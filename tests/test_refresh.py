"""Test the daily refresh's readiness checks, retries, restarts and locking."""

from dataclasses import replace
from datetime import timedelta

import pytest

from searchtide import Sources
from searchtide.plans.publish import ROLLED_ARCHIVE
from searchtide.plans.refresh import RefreshRun
from searchtide.sinks.target import TargetBusyError
from searchtide.sources.readiness import check_sources, source_readiness
from tests.made_up import NOON, write_tables
from tests.support import spy_on_table_scans, assert_same_rows, query_expected_rows

TABLES = ("search_volume_bucket", "search_usage_daily", "search_dashboard")


def make_flaky_sources(sources, failing_table, times):
    """Wrap `sources` so that the first `times` reads of `failing_table` raise an OSError."""
    failures = iter(range(times))

    def read(name):
        if name == failing_table and next(failures, None) is not None:
            raise OSError("made-up outage")
        return sources[name]

    return Sources(sources.spark, read)


def get_table_versions(target):
    return {name: table.version.number for name, table in target.published().items()}


def get_report_column(refresh, column):
    values = dict(refresh.report().select("table_name", column).collect())
    return [values[table] for table in TABLES]


def test_refresh_scans_search_facts_once(
    spark, awkward, awkward_dir, target, monkeypatch
):
    scans = spy_on_table_scans(monkeypatch, spark, "search_facts")
    refresh = RefreshRun(awkward, target)
    for _ in range(2):
        refresh.run()
        assert scans == ["checkpoint"]
    for name in TABLES:
        assert_same_rows(target.read(name), query_expected_rows(awkward_dir, name))


def test_builds_read_search_facts_directly_when_shared_read_fails(
    spark, tmp_path, target
):
    folder = write_tables(
        tmp_path, term_scores=[{"search_term": "pizza", "loaded_at": NOON}]
    )
    sources = make_flaky_sources(
        Sources.from_folder(spark, folder), "search_facts", times=1
    )
    assert RefreshRun(sources, target, retries=0).run()
    assert [target.read(name).count() for name in TABLES] == [0, 0, 0]


def test_usage_cutoff_is_unchanged_when_archive_cutoff_advances(
    awkward, awkward_dir, target
):
    target.table(ROLLED_ARCHIVE).replace(
        awkward["dashboard_archive"], cutoff="2024-01-01"
    )
    RefreshRun(awkward, target).run()
    for name in TABLES:
        cutoff_filter = (
            "true"
            if name == "search_usage_daily"
            else "search_event_start_ts >= '2024-01-01'"
        )
        assert_same_rows(
            target.read(name),
            query_expected_rows(awkward_dir, name, search_facts=cutoff_filter),
        )


def test_restart_builds_only_missing_tables(awkward, awkward_dir, target):
    refresh = RefreshRun(
        make_flaky_sources(awkward, "districts", times=7),
        target,
        retry_wait=timedelta(0),
    )
    with pytest.raises(OSError, match="made-up outage"):
        refresh.run()
    assert get_table_versions(target) == dict.fromkeys(TABLES[:2], 1)

    assert refresh.run()
    assert get_table_versions(target) == dict.fromkeys(TABLES, 1)
    assert get_report_column(refresh, "attempts") == [1, 1, 8]
    for name in TABLES:
        assert_same_rows(target.read(name), query_expected_rows(awkward_dir, name))


def test_only_usage_is_rebuilt_when_term_scores_is_empty(
    awkward, awkward_dir, target, caplog
):
    RefreshRun(awkward, target).run()
    refresh = RefreshRun(
        awkward.replacing(term_scores=awkward["term_scores"].limit(0)), target
    )
    assert not refresh.run()
    assert "term_scores has no rows" in caplog.text
    assert get_report_column(refresh, "status") == ["kept", "rebuilt", "kept"]
    assert get_table_versions(target) == dict(zip(TABLES, [1, 2, 1]))
    assert_same_rows(
        target.read(TABLES[1]), query_expected_rows(awkward_dir, TABLES[1])
    )


def test_usage_failure_does_not_block_dashboard(awkward, target):
    refresh = RefreshRun(make_flaky_sources(awkward, "daily_visitors", times=1), target)
    with pytest.raises(OSError, match="made-up outage"):
        replace(refresh, retries=0, concurrent=False).run()
    assert set(get_table_versions(target)) == {
        "search_volume_bucket",
        "search_dashboard",
    }


def test_refresh_does_not_start_when_target_is_locked(awkward, target):
    with target.exclusive(), pytest.raises(TargetBusyError):
        RefreshRun(awkward, target).run()
    assert get_table_versions(target) == {}


def test_missing_tables_are_not_ready(spark, tmp_path):
    tables = ["districts", "term_scores"]
    expected = [("districts", -1, False), ("term_scores", -1, True)]
    assert source_readiness(spark, str(tmp_path), tables).collect() == expected
    assert (
        check_sources(Sources.from_catalog(spark, "default"), tables).collect()
        == expected
    )


def test_catalog_tables_are_conformed_to_declared_schema(spark):
    spark.sql("CREATE SCHEMA warehouse")
    spark.sql(
        "CREATE VIEW warehouse.districts AS SELECT 'Docks' district_name, 1 extra, 7 district_id"
    )
    districts_df = Sources.from_catalog(spark, "warehouse")["districts"]
    assert districts_df.dtypes == [
        ("district_id", "bigint"),
        ("district_name", "string"),
    ]
    assert districts_df.collect() == [(7, "Docks")]
