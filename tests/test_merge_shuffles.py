"""Test that merges shuffle each batch once and never shuffle stored rows, at any key count."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from searchtide import Sources
from searchtide.marts.usage import build_usage_rows
from searchtide.operators import lookup
from searchtide.operators.lookup import KeyBloomFilter
from searchtide.plans.incremental import merge_dashboard, merge_usage
from searchtide.sinks import ledger
from searchtide.sinks.target import TableSpec
from tests.made_up import NOON, search, make_visit, write_tables
from tests.support import assert_same_rows, query_expected_rows, get_query_plan

pytestmark = pytest.mark.usefixtures("no_broadcast")

MARCH = datetime(2024, 3, 1)
SHUFFLE_PATTERN = re.compile(r"Exchange \w+partitioning")


def test_bloom_filter_splits_rows_without_shuffle(spark, capsys):
    df = spark.range(30_000).selectExpr("nullif(id, 0) AS key")
    bloom_filter = KeyBloomFilter(df.filter("key IS NULL OR key < 3000"), ["key"])
    splits = [bloom_filter.within(df), bloom_filter.without(df)]
    matched_keys, unmatched_keys = (
        {row.key for row in split_df.collect()} for split_df in splits
    )
    assert {None, *range(1, 3000)} <= matched_keys and len(matched_keys) < 3500
    assert unmatched_keys == set(range(1, 30_000)) - matched_keys
    assert not any(
        SHUFFLE_PATTERN.search(get_query_plan(split_df, capsys)) for split_df in splits
    )


def test_ledger_shuffles_each_batch_once(spark, target, monkeypatch, capsys):
    plans = []
    write_parquet = DataFrameWriter.parquet
    checkpoint = ledger.checkpoint

    def record_plan(df):
        plans.append(get_query_plan(df, capsys))
        return df

    monkeypatch.setattr(ledger, "checkpoint", lambda df: checkpoint(record_plan(df)))
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (record_plan(writer._df), write_parquet(writer, path)),
    )
    notes_ledger = ledger.Ledger(target.table(TableSpec("notes", day_column="dte")))
    date_expr = "date_add(DATE'2024-01-01', int(id % 2)) AS dte"
    for size in (10, 20):
        notes_ledger.add(
            spark.range(100).selectExpr(date_expr, f"nullif(id % {size}, 0) n")
        )
    assert (notes_ledger.since(0).count(), notes_ledger.since(1).count()) == (20, 10)
    assert len(SHUFFLE_PATTERN.findall("".join(plans))) == 2


def test_usage_shuffles_visits_and_activity_once_each(awkward, capsys):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((dte.*)\)",
        get_query_plan(build_usage_rows(awkward), capsys),
    )
    assert (
        len([key for key in shuffle_keys if re.search(r"\b(device_id|id)#", key)]) == 2
    )


@pytest.mark.parametrize(
    ("name", "merge"),
    [("search_dashboard", merge_dashboard), ("search_usage_daily", merge_usage)],
)
def test_merge_is_exact_with_saturated_bloom_filters(
    spark, tmp_path, target, monkeypatch, name, merge
):
    monkeypatch.setattr(lookup, "_FEWEST_WORDS", 1)
    next_day_search = search(
        search_term="kibble", search_event_start_ts=NOON + timedelta(days=1)
    )
    late_searches = [
        search(search_term=f"term {n}", device_id=f"d{n}", loaded_at=MARCH)
        for n in range(200)
    ]
    colliding_search = search(search_term="pizz", device_id="ad", loaded_at=MARCH)
    source_dir = write_tables(
        tmp_path,
        search_facts=[search(), next_day_search, colliding_search, *late_searches],
        daily_visitors=[make_visit(device_id=device) for device in ("d", "ad", "d7")],
        term_scores=[{"search_term": "kibble", "pet_score": 1.0, "loaded_at": MARCH}],
    )
    sources = Sources.from_folder(spark, source_dir)
    merge(sources, target, loaded_before=MARCH)
    assert_same_rows(
        merge(sources, target).read(), query_expected_rows(source_dir, name)
    )
