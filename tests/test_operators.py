"""Test that the generic operators match native Spark or brute-force results and handle key skew."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import collect_list, spark_partition_id

from searchtide.operators.combine import aggregate, top_per_group
from searchtide.operators.distinct import count_distinct
from searchtide.operators.graph import connected_components, find_roots
from searchtide.operators.lookup import (
    BROADCAST_BYTES_SETTING,
    STREAM_SPLITS_SETTING,
    fits_broadcast,
    lookup,
    lookup_many,
    split_by_key_frequency,
)
from searchtide.operators.one_edit import find_min_neighbours, find_one_edit_edges
from searchtide.operators.sequence import with_previous, with_previous_in_slices
from tests import brute_force
from tests.support import assert_same_rows, get_query_plan, collect_records, settings

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where 50% of rows have key 0, 10% a null key and the rest many other keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 > 0 THEN id % 301 END AS key"
    return spark.range(0, num_rows, 1, 32).selectExpr(key_expr, "id")


@pytest.fixture
def table(spark):
    return spark.range(300).selectExpr("nullif(id % 200, 199) AS key", "id AS value")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("small", [True, False])
def test_lookup_matches_native_join(spark, table, how, small):
    df = make_skewed_df(spark, 2000)
    expected = collect_records(df.join(table, "key", how))
    assert_same_rows(lookup(df, table, ["key"], how, small=small), expected)


@pytest.mark.parametrize("small", [True, False])
def test_null_safe_lookup_matches_null_keys(spark, table, small):
    joined_df = lookup(
        make_skewed_df(spark, 2000), table, ["key"], null_safe=True, small=small
    )
    assert [row.value for row in joined_df.collect() if row.key is None] == [199] * 200


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_balances_hot_key_with_duplicate_rows(spark, table):
    df = make_skewed_df(spark, 20_000).select("key")
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        assert get_largest_partition_share(df.join(table, "key", "left")) > 0.5
        assert get_largest_partition_share(lookup(df, table, ["key"])) < 0.2


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_many_balances_hot_key_on_right_side(spark, table):
    skewed_df = make_skewed_df(spark, 20_000)
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        joined_df = lookup_many(table, skewed_df, ["key"], skew_of=table)
        assert_same_rows(
            joined_df, collect_records(table.join(skewed_df, "key", "left"))
        )
        assert get_largest_partition_share(joined_df) < 0.2


@pytest.mark.usefixtures("no_broadcast")
def test_hot_keys_are_detected_by_sampling_multi_file_input(spark, table, tmp_path):
    make_skewed_df(spark, 20_000).write.parquet(str(tmp_path / "many"))
    skewed_df = spark.read.parquet(str(tmp_path / "many"))
    with settings(
        spark, {**MANY_PARTITIONS_SETTINGS, "spark.sql.files.maxPartitionBytes": "1m"}
    ):
        assert get_largest_partition_share(lookup(skewed_df, table, ["key"])) < 0.2
        joined_df = lookup_many(table, skewed_df, ["key"])
        assert_same_rows(
            joined_df, collect_records(table.join(skewed_df, "key", "left"))
        )
        assert get_largest_partition_share(joined_df) < 0.2


def test_fits_broadcast_accounts_for_string_length(spark):
    with settings(spark, {BROADCAST_BYTES_SETTING: "10000"}):
        assert fits_broadcast(spark.range(10).selectExpr("'x' AS text"))
        assert not fits_broadcast(
            spark.range(10).selectExpr("repeat('x', 1000) AS text")
        )
        assert not fits_broadcast(
            spark.range(10).selectExpr("struct(repeat('x', 1000)) AS nest")
        )
        assert not fits_broadcast(spark.range(1000))


def test_lookup_rejects_mismatched_join_key_types(spark, table):
    with pytest.raises(ValueError, match="same types"):
        lookup(spark.range(1).selectExpr("1 AS key"), table, ["key"])


def test_count_distinct_matches_native_aggregates(spark):
    df = spark.range(6000).selectExpr(
        "nullif(pmod(hash(id), 40), 0) AS key",
        "nullif(pmod(hash(id, 1), 90), 0) AS item",
        "if(key = 1, NULL, nullif(pmod(hash(id, 2), 80) - 5, 7)) AS low",
        "CASE key WHEN 2 THEN 0 WHEN 3 THEN 999 ELSE nullif(id % 3, 0) * 62 END AS high",
    )
    expected_df = aggregate(
        df,
        ["key"],
        {
            "items": "count(DISTINCT item)",
            "some": "count(DISTINCT if(low > 60, item, NULL))",
            "lows": "sum(DISTINCT low)",
            "highs": "sum(DISTINCT high)",
        },
    )
    counts = {"items": "true", "some": "low > 60"}
    sums = {"lows": "low", "highs": "high"}
    assert_same_rows(
        count_distinct(df, ["key"], "item", counts, sums), collect_records(expected_df)
    )


def test_top_per_group_limits_before_shuffle(spark, capsys):
    top_df = top_per_group(make_skewed_df(spark, 1000), ["key"], "id DESC", 3, "place")
    assert "row_number(), 3, Partial" in get_query_plan(top_df, capsys)


@pytest.mark.parametrize("value", ["id", "if(id % 1499 = 0, id, NULL)"])
@pytest.mark.parametrize("look_back", [with_previous, with_previous_in_slices])
def test_with_previous_matches_window_function_across_slices(spark, value, look_back):
    df = make_skewed_df(spark, 6000).selectExpr("*", f"{value} AS value")
    window_spec = (
        "PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    expected = collect_records(
        df.selectExpr("*", f"last(value, true) OVER ({window_spec}) AS previous")
    )
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        result_df = look_back(df, ["key"], ["id"], "value")
        assert_same_rows(result_df, expected)
        assert (
            get_largest_partition_share(
                result_df.filter("previous IS DISTINCT FROM -1")
            )
            < 0.25
        )


def test_split_by_key_frequency_isolates_all_rows_of_hot_keys(spark):
    skewed_df = make_skewed_df(spark, 200_000)
    dfs = (skewed_df, *split_by_key_frequency(skewed_df, ["key"]))
    key_counts, regular_counts, hot_counts = (
        dict(df.groupBy("key").count().collect()) for df in dfs
    )
    assert hot_counts == {key: key_counts.pop(key) for key in (0, None)}
    assert regular_counts == key_counts


def test_streaming_lookup_uses_configured_split_count(spark, table, tmp_path):
    df = make_skewed_df(spark, 2000)
    path = str(tmp_path / "rows")
    df.write.parquet(path)
    stream_df = spark.readStream.schema(df.schema).parquet(path)
    batches = []
    with settings(spark, {STREAM_SPLITS_SETTING: "5"}):
        joined_df = lookup(stream_df, table, ["key"], small=False)
    assert "5 AS _splits" in joined_df._jdf.queryExecution().analyzed().toString()
    writer = joined_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(collect_records(batch_df))
    )
    writer = writer.option("checkpointLocation", str(tmp_path / "progress"))
    writer.trigger(availableNow=True).start().awaitTermination()
    assert_same_rows(df.join(table, "key", "left"), *batches)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(999, node) for node in range(400, 600)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1400, 1500)) for _ in range(250)
    ]
    labelled_df = connected_components(
        spark.createDataFrame(edges * 2, "node long, neighbour long")
    )
    components = labelled_df.groupBy("component").agg(collect_list("node")).collect()
    nodes = {node for edge in edges for node in edge}
    assert {
        frozenset(row[1]) for row in components
    } == brute_force.find_connected_components(nodes, edges)
    assert sum(len(row[1]) for row in components) == len(nodes)


def test_find_roots_handles_long_chains_and_paths_into_cycles(spark):
    rng = random.Random(2)
    parents = {node: node + 1 for node in range(130)}
    for start, length in [(200, 2), (210, 3), (220, 8), (240, 37)]:
        cycle = rng.sample(range(start, start + length), length)
        parents |= dict(zip(cycle, cycle[1:] + cycle[:1]))
        parents |= {-start: -start - 1, -start - 1: cycle[0]}
    parents |= {node: rng.randrange(500, 700) for node in range(500, 690)}
    roots_df = find_roots(
        spark.createDataFrame(list(parents.items()), "node long, parent long")
    )
    assert {
        row.node: row[1:] for row in roots_df.collect()
    } == brute_force.resolve_tree_roots(parents)


@pytest.fixture
def texts():
    """Return short strings over three code points, plus a long one with edits at boundary positions."""
    rng = random.Random(3)
    short_texts = [
        "".join(chars) for size in range(1, 8) for chars in product("ab🌮", repeat=size)
    ]
    long_text = "".join(rng.choices("ab 🌮", k=2500))
    edited_texts = [
        long_text[:pos] + inserted + long_text[pos + num_deleted :]
        for pos in (0, 49, 50, 51, 1250, 2499, 2500)
        for inserted, num_deleted in [("x", 0), ("x", 1), ("", 1), ("xy", 2)]
    ]
    return list(
        dict.fromkeys(
            [long_text, *short_texts[:12], *rng.sample(short_texts, 400), *edited_texts]
        )
    )


def test_find_min_neighbours_matches_brute_force(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    result_df = find_min_neighbours(
        df.filter("node % 3 > 0"), df.filter("node % 3 = 0")
    )
    expected = {
        node: candidate
        for candidate in reversed(range(0, len(texts), 3))
        for node in range(len(texts))
        if node % 3 and brute_force.is_one_edit_apart(texts[node], texts[candidate])
    }
    assert dict(result_df.collect()) == expected


def test_one_edit_edges_are_valid_and_preserve_connected_components(spark, texts):
    texts = [text for text in texts if len(text) < 60]
    df = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    edges = [(texts[a], texts[b]) for a, b in find_one_edit_edges(df).collect()]
    assert all(brute_force.is_one_edit_apart(*edge) for edge in edges)
    all_edges = brute_force.find_one_edit_pairs(texts)
    assert brute_force.find_connected_components(
        texts, edges
    ) == brute_force.find_connected_components(texts, all_edges)


def test_one_edit_edge_count_is_linear_in_clique_size(spark):
    clique = [(i, f"noodle{chr(0x4E00 + i)}") for i in range(500)]
    assert (
        find_one_edit_edges(
            spark.createDataFrame(clique, "node long, text string")
        ).count()
        == 499
    )
