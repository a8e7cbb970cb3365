"""Tests for running jobs through the CLI."""

from pathlib import Path

import pytest

from searchtide.cli import EXIT_TEMPFAIL, main
from searchtide.registry import QUERIES
from tests.made_up import search, make_visit, write_table, write_tables


def test_refresh_without_scores_creates_usage_view_and_returns_tempfail(
    spark, tmp_path, target
):
    source_dir = write_tables(tmp_path, daily_visitors=[make_visit()])
    options = [
        "--sources",
        source_dir,
        "--target",
        target.folder.path,
        "--views",
        "default",
    ]
    assert main(["refresh", *options, "--retries", "0"]) == EXIT_TEMPFAIL
    assert spark.table("default.search_usage_daily").first().daily_visits == 1


def test_maintenance_commands_apply_rules_file(tmp_path, target, capsys):
    source_dir = write_tables(tmp_path, search_facts=[search(experience="outlet")])
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text('experience = "outlet"')
    options = [
        "--sources",
        source_dir,
        "--target",
        target.folder.path,
        "--rules",
        str(rules_path),
    ]
    assert main(["merge", "dashboard", *options]) == 0
    assert main(["backfill", "2024-01-09", "2024-01-11", *options]) == 0
    assert main(["roll-forward", "2024-02-01", *options]) == 0
    assert (
        target.read("dashboard_archive").count()
        == target.read("search_dashboard").count()
        == 1
    )

    assert main(["unused", "--target", target.folder.path, "--keep-versions", "1"]) == 0
    unused_paths = capsys.readouterr().out.splitlines()
    assert unused_paths and all(Path(path).is_dir() for path in unused_paths)


def test_stream_processes_files_in_landing_dir(tmp_path, empty_dir, target):
    (tmp_path / "search_facts.parquet").mkdir()
    write_table(
        tmp_path / "search_facts.parquet" / "0.parquet", "search_facts", [search()]
    )
    options = [
        "--sources",
        empty_dir,
        "--target",
        target.folder.path,
        "--landing",
        str(tmp_path),
    ]
    assert main(["stream", "null_result_rate", *options]) == 0
    assert target.read("live_null_result_rate").count() == 3


def test_query_writes_its_result(spark, tmp_path, empty_dir):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "source_readiness",
                "--sources",
                empty_dir,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 9


def test_only_publishing_queries_accept_target(empty_dir, target):
    options = ["--sources", empty_dir, "--target", target.folder.path]
    assert main(["query", "search_facts_validation", *options]) == 0
    assert list(target.published()) == ["search_facts_quarantine"]
    with pytest.raises(SystemExit, match="no use for target_dir"):
        main(["query", "search_base", *options])


def test_locked_target_returns_tempfail(empty_dir, target):
    options = ["--sources", empty_dir, "--target", target.folder.path]
    with target.exclusive():
        assert main(["merge", "usage", *options]) == EXIT_TEMPFAIL


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(": ")[0] for line in lines] == list(QUERIES)
