"""Tests that source mixing meets its targets, follows curriculum schedules and is deterministic."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from searchtide.llm.mixing import (
    Curriculum,
    schedule_quantile,
    build_ramped_schedules,
    source_mix,
)
from tests.llm import plain
from tests.support import NO_BROADCAST_SETTINGS, settings

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
SCHEDULES_SCHEMA = "source string, schedule array<double>"


def compute_capped_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        rate = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if rate * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_mixture(actual, input_rows):
    rows_by_source = defaultdict(list)
    rows_by_id = {row.doc_id: row for row in actual}
    assert len(rows_by_id) == len(actual) == len(input_rows)
    for doc_id, source, text in input_rows:
        row = rows_by_id[doc_id]
        assert row.size == len(plain.words(text))
        assert row.taken in [row.size * epochs for epochs in range(4)]
        rows_by_source[source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_capped_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        tolerance = max(row.size for row in source_rows) / 2 + 1e-6
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, abs=tolerance
        )


def test_sample_corpus_mix_is_independent_of_partitioning(
    spark, sample_dir, sample_rows
):
    actual = source_mix(spark, sample_dir).collect()
    assert_valid_mixture(actual, sample_rows("documents", "doc_id", "source", "text"))
    with settings(
        spark, {**NO_BROADCAST_SETTINGS, "spark.sql.shuffle.partitions": "9"}
    ):
        assert sorted(source_mix(spark, sample_dir).collect()) == sorted(actual)


def test_caps_small_sources_and_includes_edge_case_sources(spark, tmp_path):
    rows = [(n, "b" if n % 2 else None, "word " * (n % 9)) for n in range(200)]
    rows += [
        (200, "Z", "one"),
        (201, "a", None),
        (202, "é", "two words"),
        (203, "", ""),
    ]
    rows += [(204, "🌮", "word " * 100_000), (205, "\uffff", "x y z")]
    documents = plain.table(spark, rows, SOURCED_DOCUMENTS_SCHEMA, ["size", "target"])
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert_valid_mixture(source_mix(spark, str(tmp_path)).collect(), rows)


def test_training_order_follows_schedules(spark):
    rows = [(n, ("early", "late", "unplanned")[n % 3], "a b") for n in range(1200)]
    schedules = [
        ("early", [2.0, 0.0]),
        ("late", [0.0, 1.0, 2.0]),
        ("absent", [9.0]),
        ("late", []),
    ]
    documents = plain.table(
        spark, rows, SOURCED_DOCUMENTS_SCHEMA, ["slice", "position"]
    )
    mix = Curriculum(
        documents, plain.table(spark, schedules, SCHEDULES_SCHEMA)
    ).training_order()
    assert mix.columns == [
        "doc_id",
        "source",
        "text",
        "odd.name",
        "slice",
        "epoch",
        "position",
    ]
    ordered_rows = mix.collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    assert Counter(row.epoch for row in ordered_rows) == {0: 800, 1: 400}
    for prefix_length in (300, 600, 900, 1200):
        late_count = sum(row.source == "late" for row in ordered_rows[:prefix_length])
        assert late_count == pytest.approx(600 * (prefix_length / 1200) ** 2, abs=1)


def test_duplicate_and_null_id_rows_are_separate_documents(spark):
    documents = plain.table(
        spark,
        [(1, "a", "x"), (1, "a", "x"), (None, "a", "y")],
        SOURCED_DOCUMENTS_SCHEMA,
    )
    mix = Curriculum(
        documents, plain.table(spark, [("a", [1.0])], SCHEDULES_SCHEMA), budget=2
    )
    assert Counter(row.doc_id for row in mix.training_order().collect()) == {
        1: 4,
        None: 2,
    }


def test_duplicate_and_null_id_rows_report_sampled_size_separately(spark, tmp_path):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "x y"), (None, "a", "x y z")]
    rows += [(1, "b", "x " * 99)]
    plain.table(spark, rows, SOURCED_DOCUMENTS_SCHEMA, ["row_id"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = source_mix(spark, str(tmp_path)).select("size", "taken").collect()
    assert sorted(actual) == [(1, 3), (1, 3), (2, 6), (3, 9), (99, 99)]


def test_schedule_quantile_handles_zero_weight_interval(spark):
    shares = spark.createDataFrame([(0.0,), (0.375,), (0.625,), (1.0,)], "share double")
    position = schedule_quantile(lit([2.0, 0.0, 0.0, 2.0]), col("share"))
    positions = [row[0] for row in shares.select(position).collect()]
    assert positions == pytest.approx([0, 1 / 6, 5 / 6, 1])


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = plain.table(spark, [], SOURCED_DOCUMENTS_SCHEMA)
    single_row_df = plain.table(spark, [(1, "a", "x")], SOURCED_DOCUMENTS_SCHEMA)
    assert (
        Curriculum(empty_df, build_ramped_schedules(empty_df))
        .training_order()
        .collect()
        == []
    )
    with pytest.raises(Exception, match="not negative"):
        Curriculum(
            single_row_df, plain.table(spark, [("a", [1.0, -1.0])], SCHEDULES_SCHEMA)
        )
