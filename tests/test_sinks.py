"""Test that table writes are atomic and that a target allows only one run at a time."""

import os
import time
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from searchtide import Target
from searchtide.sinks import table as table_module
from searchtide.sinks.folders import get_shared_folder
from searchtide.sinks.ledger import Ledger
from searchtide.sinks.target import TableSpec, TargetBusyError

SPEC = TableSpec("notes", day_column="dte")
MON, TUE, WED = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def target(spark, tmp_path):
    return Target(spark, str(tmp_path))


@pytest.fixture
def notes(spark):
    def make_notes_df(note, *days):
        date_literals = ", ".join(f"DATE'{day}'" for day in days)
        return spark.sql(
            f"SELECT explode(CAST(array({date_literals}) AS array<date>)) AS dte, '{note}' AS note"
        )

    return make_notes_df


def read_sorted_rows(target):
    return sorted(target.read(SPEC.name).collect())


def test_replace_days_preserves_other_partitions_and_archive(target, notes):
    table = target.table(SPEC)
    table.replace(notes("first", MON, TUE, WED), archive=notes("", TUE).drop("note"))
    table.replace_days(notes("second", TUE), [TUE, WED])
    table.append(notes("third", TUE), [TUE])
    rows = target.read(SPEC.name).collect()
    assert len(rows) == 4
    assert set(rows) == {(MON, "first"), (TUE, None), (TUE, "second"), (TUE, "third")}
    assert sorted(table.read_computed([TUE, WED]).collect()) == [
        (TUE, "second"),
        (TUE, "third"),
    ]
    assert table.read(1).count() == 4


def test_failed_write_preserves_rows_and_properties(target, notes):
    table = target.table(SPEC)
    table.replace(notes("good", MON), step=1)
    failing_df = notes("bad", MON, TUE).selectExpr(
        "dte", "if(day(dte) = 2, raise_error('made-up fault'), note) AS note"
    )
    with pytest.raises(Exception, match="made-up fault"):
        table.replace(failing_df, step=2)
    assert read_sorted_rows(target) == [(MON, "good")]
    assert target.table(SPEC).properties == {"step": 1}


def test_smaller_builds_are_compacted_and_reported_unused(target, notes, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_BUILDS", 2)
    table = target.table(SPEC)
    for step, day in enumerate([MON, TUE, WED]):
        table.append(notes("note", day), [day], step=step)
    assert read_sorted_rows(target) == [(MON, "note"), (TUE, "note"), (WED, "note")]
    assert (len(table.version.builds), table.properties) == (2, {"step": 2})
    assert table.unused_folders(keep_versions=2) == []
    unused_folders = table.unused_folders(keep_versions=1)
    assert len(unused_folders) == 2 and all(
        Path(folder).is_dir() for folder in unused_folders
    )


def test_catalog_table_reflects_latest_committed_write(spark, tmp_path, notes):
    table = Target(spark, str(tmp_path), "default").table(SPEC)
    table.replace(notes("none"))
    assert spark.table("default.notes").dtypes == [("dte", "date"), ("note", "string")]
    table.replace_days(notes("first", MON, TUE), [MON, TUE])
    table.replace_days(notes("second", TUE), [TUE])
    with pytest.raises(Exception, match="made-up fault"):
        table.replace(
            notes("", MON).selectExpr(
                "dte", "string(raise_error('made-up fault')) note"
            )
        )
    assert sorted(spark.table("default.notes").collect()) == [
        (MON, "first"),
        (TUE, "second"),
    ]


def test_expose_registers_only_public_tables_in_new_schema(spark, target, notes):
    target.table(SPEC).replace(notes("note", MON))
    target.table(TableSpec("state", internal=True)).replace(notes("state", MON))
    Target(spark, target.folder.path, "added_later").expose()
    assert [table.name for table in spark.catalog.listTables("added_later")] == [
        "notes"
    ]


def test_temporary_and_named_targets_use_same_partition_layout(spark, target, notes):
    for destination in (target, Target.at(spark, None)):
        destination.table(SPEC).replace(notes("note", MON))
        assert [
            Path(file).parent.name for file in SPEC.read(destination).inputFiles()
        ] == [f"dte={MON}"]


def test_cleanup_removes_only_old_builds_from_same_writer(target, notes):
    target.table(SPEC).replace(notes("an earlier run", MON))
    table = target.table(SPEC)
    for note in ("old", "recent", "current"):
        table.replace(notes(note, MON))
    table.tidy(keep_versions=2)
    assert len(table.unused_folders(keep_versions=2)) == 1
    assert [table.read(version).first().note for version in (1, 3)] == [
        "an earlier run",
        "recent",
    ]


def test_ledger_returns_deduplicated_unprocessed_rows(target, notes):
    ledger = Ledger(target.table(SPEC))
    derived_table = target.table(TableSpec("derived"))
    ledger.add(notes("first", MON, MON))
    derived_table.replace(
        ledger.since(ledger.accounted_in(derived_table)), **ledger.receipt
    )
    for batch_df in (
        notes("first", MON, TUE),
        notes("first", TUE),
        notes("second", WED),
    ):
        ledger.add(batch_df)
    unprocessed_df = ledger.since(ledger.accounted_in(derived_table)).drop("entry")
    assert derived_table.read().count() == 1
    assert sorted(unprocessed_df.collect()) == [(TUE, "first"), (WED, "second")]
    ledger.restart(notes("anew", MON))
    assert ledger.accounted_in(derived_table) == 0


def test_unpublished_table_cannot_be_read(target):
    assert target.published() == {}
    with pytest.raises(FileNotFoundError):
        target.read(SPEC.name)


def test_publish_text_does_not_overwrite_existing_file(target):
    target.folder.publish_text("record", "first")
    with pytest.raises(FileExistsError):
        target.folder.publish_text("record", "second")
    assert target.folder.read_text("record") == "first"


def test_conflicting_concurrent_write_is_rejected(target, notes, monkeypatch):
    slow_writer = target.table(SPEC)
    fast_writer = target.table(SPEC)
    original_write = slow_writer._write

    def write_after_concurrent_commit(df):
        fast_writer.append(notes("quick", MON), [MON])
        return original_write(df)

    monkeypatch.setattr(slow_writer, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        slow_writer.append(notes("slow", TUE), [TUE])
    assert read_sorted_rows(target) == [(MON, "quick")]


def test_second_run_is_rejected_while_first_renews_lease(spark, tmp_path):
    first = Target(spark, str(tmp_path))
    second = Target(spark, str(tmp_path))
    lease = timedelta(seconds=2)
    with first.exclusive(lease):
        time.sleep(2.5)
        with pytest.raises(TargetBusyError), second.exclusive(lease):
            pass
    with second.exclusive(lease):
        pass


def test_lease_of_killed_run_expires(target, tmp_path):
    (target.folder / "_claims").write_text("killed", "")
    an_hour_ago = time.time() - 3600
    os.utime(tmp_path / "_claims" / "killed", (an_hour_ago, an_hour_ago))
    with target.exclusive():
        pass


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_folder(configured_session).path == "hdfs:///shared"


def test_local_mode_falls_back_to_temporary_shared_folder():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert Path(
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context)).path
    ).is_dir()
