"""Helpers for comparing Spark results against DuckDB results and plain Python values."""

import math
from collections import Counter
from contextlib import contextmanager

import duckdb
from pyspark.sql import DataFrameWriter

from searchtide.definitions import build_definition_sql
from searchtide.operators.lookup import BROADCAST_BYTES_SETTING
from searchtide.sources.schemas import SOURCE_TABLES

# Force every lookup onto the code path used for tables too large to broadcast.
NO_BROADCAST_SETTINGS = {
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def connect(source_dir, **filters):
    """Open a DuckDB connection with one view per source table, applying any per-table filters."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        view_sql = (
            f"FROM '{source_dir}/{name}.parquet' WHERE {filters.get(name, 'true')}"
        )
        connection.execute(f"CREATE VIEW {name} AS {view_sql}")
    return connection


def query_expected_rows(
    source_dir, definition, condition="true", columns="*", **filters
):
    """Run a SQL definition in DuckDB and return the rows matching `condition` as dictionaries."""
    sql = (
        f"SELECT {columns} FROM ({build_definition_sql(definition)}) WHERE {condition}"
    )
    return connect(source_dir, **filters).sql(sql).to_arrow_table().to_pylist()


def collect_records(df):
    return [row.asDict() for row in df.collect()]


def assert_same_rows(df, expected):
    assert_same_records(collect_records(df), expected)


def assert_same_records(actual, expected):
    """Assert that column order and rows match, counting duplicates but ignoring row order."""
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


def spy_on_row_counts(monkeypatch, module, name, argument=0):
    """Patch a function and return a list that records one argument's row count on each call."""
    original, row_counts = getattr(module, name), []

    def spy(*args):
        row_counts.append(args[argument].count())
        return original(*args)

    monkeypatch.setattr(module, name, spy)
    return row_counts


def spy_on_table_scans(monkeypatch, spark, table):
    """Return a list that records each collect, checkpoint and write that scans a source table."""
    dataframe_cls, actions = type(spark.range(0)), []

    def patch_action(cls, name):
        original = getattr(cls, name)

        def spy(self, *args):
            df = self if cls is dataframe_cls else self._df
            if any(f"/{table}.parquet" in file for file in df.inputFiles()):
                actions.append(name)
            return original(self, *args)

        monkeypatch.setattr(cls, name, spy)

    patch_action(dataframe_cls, "collect")
    patch_action(dataframe_cls, "checkpoint")
    patch_action(DataFrameWriter, "parquet")
    return actions


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_multiset(rows):
    return Counter(tuple(map(_normalise_value, row.values())) for row in rows)


def _normalise_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return value
