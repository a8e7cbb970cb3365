"""Test that dashboard searches are shuffled once, with salted keys and packed string columns."""

import re

import pytest

from searchtide.marts.dashboard import computed_dashboard
from searchtide.operators.lookup import salt_groups
from searchtide.operators.packing import shuffle_packed
from tests.support import assert_same_rows, get_query_plan, collect_records


@pytest.mark.usefixtures("no_broadcast")
def test_dashboard_shuffles_searches_and_labels_once_each(awkward, capsys):
    plan = get_query_plan(computed_dashboard(awkward), capsys)
    assert len(re.findall(r"Exchange hashpartitioning\(.*search_term#", plan)) == 2


def test_salting_splits_hot_key_without_splitting_groups(spark):
    df = spark.range(2000).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS key", "id % 500 AS part"
    )
    lookup_df = df.groupBy("key").count()
    salted_df, replicated_df = salt_groups(
        df, lookup_df, ["key"], ["key", "part"], "count", "salt"
    )
    assert salted_df.distinct().count() == df.distinct().count()
    assert salted_df.filter("key = 0").select("salt").distinct().count() == 8
    assert salted_df.join(replicated_df, ["key", "salt"]).count() == 2000


def test_packed_strings_round_trip_byte_for_byte(spark):
    # Synthetic values; the last two are intentionally invalid UTF-8.
    values = [
        b"",
        b" ",
        b"`",
        b"~",
        b"a`~b",
        b"\n",
        "phở 🌮".encode(),
        b"\xe2",
        b"\x82\xac",
    ]
    raw_df = spark.createDataFrame(
        [(value,) for value in [None, *values]], "raw binary"
    ).coalesce(1)
    pairs_df = raw_df.toDF("one").crossJoin(raw_df.toDF("other"))
    df = pairs_df.selectExpr(
        "hash(one) AS key",
        *(f"string({col}) {col}{n}" for n in "123" for col in pairs_df.columns),
    )

    def shuffle(packed_df):
        assert len(packed_df.columns) == 3
        return packed_df.repartition("key")

    shuffled_df = shuffle_packed(df, shuffle, ["key"])
    hex_exprs = [f"hex({name}) AS {name}" for name in df.columns]
    assert shuffled_df.dtypes == df.dtypes
    assert_same_rows(
        shuffled_df.selectExpr(*hex_exprs), collect_records(df.selectExpr(*hex_exprs))
    )
