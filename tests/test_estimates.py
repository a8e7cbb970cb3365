"""Test error bounds of approximate queries on tables large enough for sketches to be inexact."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from searchtide.functions.funnel import BASIC_FUNNEL, FULL_FUNNEL
from searchtide.marts.volume import BUCKETS
from searchtide.operators.combine import union_all
from searchtide.operators.distinct import estimate_distinct
from searchtide.registry import QUERIES
from searchtide.reports import sketches
from tests.made_up import make_checkout, search, make_visit, write_tables
from tests.support import query_expected_rows, collect_records, settings

TABLES = ("search_volume_bucket", "search_usage_daily", "search_dashboard")


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def assert_close(pairs):
    """Assert 99% of (estimate, exact) pairs are within about 5%, all within 10%, zeros exact."""
    assert sum(
        abs(approx - exact) <= 0.05 * exact + 1 for approx, exact in pairs
    ) >= 0.99 * len(pairs)
    assert all(abs(approx - exact) <= 0.1 * exact + 3 for approx, exact in pairs)
    assert all((approx == 0) == (exact == 0) for approx, exact in pairs)


@pytest.mark.parametrize(
    ("table", "estimated"),
    [
        (
            "search_usage_daily",
            ["daily_visits", "visit_w_search_session", *BASIC_FUNNEL],
        ),
        ("search_dashboard", list(FULL_FUNNEL)),
    ],
)
def test_approximate_tables_differ_only_in_estimated_columns(
    spark, folder, table, estimated
):
    def split_columns(rows):
        parts = [
            ([row.pop(name) or 0 for name in estimated], repr(row)) for row in rows
        ]
        return sorted((exact_part, counts) for counts, exact_part in parts)

    actual = split_columns(
        QUERIES[f"{table}_approx"](spark, folder).toArrow().to_pylist()
    )
    expected = split_columns(query_expected_rows(folder, table))
    assert [row[0] for row in actual] == [row[0] for row in expected]
    for i in range(len(estimated)):
        assert_close(
            [(row[1][i], exact_row[1][i]) for row, exact_row in zip(actual, expected)]
        )


def test_approximate_buckets_are_consistent_with_estimated_counts(spark, folder):
    rows = QUERIES["search_volume_bucket_approx"](spark, folder).collect()
    exact = {
        row["search_term"]: row
        for row in query_expected_rows(folder, "search_volume_bucket")
    }
    assert Counter(row.search_term for row in rows) == Counter(list(exact))
    assert_close(
        [
            (row.search_sessions, exact[row.search_term]["search_sessions"])
            for row in rows
        ]
    )
    total = sum(row.search_sessions for row in rows)
    for sessions, running_total, bucket in {row[1:] for row in rows}:
        assert running_total == sum(row[1] for row in rows if row[1] >= sessions)
        assert (
            bucket
            == BUCKETS[sum(100 * running_total > pct * total for pct in (57, 80, 90))]
        )


def test_distinct_estimates_are_accurate_from_zero_to_high_cardinality(spark):
    sizes = [1, 2, 30, 1000, 60_000, 250_000, 270_000, 1_500_000, 3_200_000]
    group_dfs = [
        spark.range(size).selectExpr(f"{size} AS size", "string(id) id")
        for size in sizes
    ]
    df = union_all([*group_dfs, spark.range(1).selectExpr("0 AS size")])
    estimates = dict(estimate_distinct(df, ["size"], "id", "ids").collect())
    assert estimates == pytest.approx({size: size for size in [0, *sizes]}, rel=0.025)


@pytest.fixture(scope="module")
def reordered_dirs(tmp_path_factory):
    """Write one 20,000-session group, and a copy with reversed duplicates and many row groups."""
    facts = [search(device_id=f"d{i}") for i in range(20_000)]
    visits = [make_visit(device_id=row["device_id"]) for row in facts]
    baseline_dir = write_tables(
        tmp_path_factory.mktemp("once"), search_facts=facts, daily_visitors=visits
    )
    duplicated = {
        "search_facts": facts[::-1] + facts,
        "daily_visitors": visits[::-1] + visits,
    }
    duplicated_dir = write_tables(tmp_path_factory.mktemp("twice"), **duplicated)
    path = f"{duplicated_dir}/search_facts.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=3000)
    return baseline_dir, duplicated_dir


@pytest.mark.parametrize(
    "name", [*(f"{name}_approx" for name in TABLES), "session_sketch_rollup"]
)
def test_estimates_ignore_duplicates_row_order_and_partitioning(
    spark, reordered_dirs, name
):
    baseline_dir, duplicated_dir = reordered_dirs
    expected = QUERIES[name](spark, baseline_dir).collect()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        assert QUERIES[name](spark, duplicated_dir).collect() == expected


def test_approximate_refresh_uses_estimated_buckets_in_dashboard(
    spark, tmp_path, target
):
    # Both terms have the same exact count, so only estimation error can separate their buckets.
    facts = [
        search(search_term=term, session_id=str(n))
        for term in "ab"
        for n in range(6000)
    ]
    other_tables = {
        "daily_visitors": [make_visit()],
        "term_scores": [{"search_term": "a"}],
    }
    source_dir = write_tables(tmp_path, search_facts=facts, **other_tables)
    published_df = QUERIES["daily_refresh_approx"](
        spark, source_dir, target_dir=target.folder.path
    )
    assert len(published_df.columns) == 33
    rows = published_df.collect()
    buckets, usage, dashboard = (
        [row for row in rows if row.table_name == name] for name in TABLES
    )
    bucket_by_term = {row.search_term: row.volume_bucket for row in buckets}
    assert sorted(bucket_by_term.values()) == ["head", "long tail"]
    assert {row.search_term: row.volume_bucket for row in dashboard} == bucket_by_term
    assert_close([(row.search_sessions, 6000) for row in buckets + dashboard])
    assert_close([(usage[0].search_sessions, 12_000), (usage[0].daily_visits, 1)])


def test_drift_covers_all_terms_in_exact_and_approximate_buckets(spark, folder):
    estimated = QUERIES["search_volume_bucket_approx"](spark, folder).collect()
    exact = {
        row["search_term"]: row
        for row in query_expected_rows(folder, "search_volume_bucket")
    }
    bucket_pairs = [
        (exact[row.search_term]["volume_bucket"], row.volume_bucket)
        for row in estimated
    ]
    drift = QUERIES["bucket_estimate_drift"](spark, folder).collect()
    assert {row[:2]: row.terms for row in drift} == Counter(bucket_pairs)
    assert sum(row.estimated_sessions for row in drift) == sum(
        row[1] for row in estimated
    )
    assert all(row.max_relative_error < 0.1 for row in drift)


def test_monthly_rollup_of_daily_sketches(spark, folder):
    distinct_ids = defaultdict(lambda: (set(), set()))
    for row in query_expected_rows(
        folder, "search_base", columns="dte, region_name, search_id, device_id"
    ):
        sessions, devices = distinct_ids[row["dte"].replace(day=1), row["region_name"]]
        sessions.add(row["search_id"])
        devices.add(row["device_id"])
    rows = sketches.session_sketch_rollup(spark, folder).collect()
    assert Counter(row[:2] for row in rows) == Counter(list(distinct_ids))
    for i in (0, 1):
        assert_close(
            [(row[2 + i], len(distinct_ids[row[:2]][i] - {None})) for row in rows]
        )


def assert_heavy_hitters(rows, exact_counts):
    total = sum(exact_counts.values())
    actual_terms = {row.search_term for row in rows}
    assert actual_terms >= {
        term for term, count in exact_counts.items() if count >= 0.005 * total
    }
    for row in rows:
        assert exact_counts[row.search_term] >= 0.004 * total
        assert abs(row.searches - exact_counts[row.search_term]) <= 0.001 * total
        assert row.total_searches == total


def test_heavy_hitters_are_within_error_bounds(spark, folder):
    terms = query_expected_rows(
        folder, "search_base", "search_term IS NOT NULL", columns="search_term"
    )
    exact_counts = Counter(row["search_term"] for row in terms)
    assert_heavy_hitters(
        sketches.heavy_terms_approx(spark, folder).collect(), exact_counts
    )


def test_finds_heavy_hitter_at_threshold_when_cardinality_exceeds_sketch_size(spark):
    term_sql = "CASE WHEN id < 2000 THEN 'in' WHEN id < 3599 THEN 'out' ELSE CAST(id AS string) END"
    searches_df = spark.range(400_000).selectExpr(f"{term_sql} AS search_term")
    rows = sketches.find_heavy_hitters(searches_df).collect()
    assert [row.search_term for row in rows] == ["in"]
    assert rows[0].searches == pytest.approx(2000, abs=400)


def test_order_value_quantiles(spark, folder):
    groups = defaultdict(dict)
    for row in query_expected_rows(folder, "attribution_base", "gmv IS NOT NULL"):
        key = (row["product_feature"], row["new_vertical_store_id"] is not None)
        groups[key][row["delivery_id"]] = row["gmv"]
    rows = sketches.order_value_quantiles_approx(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        values = sorted(groups[row[:2]].values())
        assert row.delivery_count == len(values)
        for probability, quantile in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = [rank for rank, value in enumerate(values, 1) if value == quantile]
            rank_error = min(abs(rank - probability * len(values)) for rank in ranks)
            assert rank_error <= 0.005 * len(values) + 1


def test_quantiles_preserve_decimal_precision(spark, tmp_path):
    deliveries = [
        {"delivery_id": 1, "order_cart_uuid": "o1", "gov": 123456789012345678}
    ]
    source_dir = write_tables(
        tmp_path, attribution_events=[make_checkout()], deliveries=deliveries
    )
    quantiles = sketches.order_value_quantiles_approx(spark, source_dir).first()[3:]
    assert quantiles == (Decimal("1234567890123456.78"),) * 3


def test_audience_overlap(spark, folder):
    intents = defaultdict(list)
    audiences = defaultdict(set)
    for row in query_expected_rows(folder, "term_intents"):
        intents[row["search_term"]].append(row["intent"])
    for row in query_expected_rows(
        folder, "search_base", "device_id IS NOT NULL", "search_term, device_id"
    ):
        for intent in intents[row["search_term"]]:
            audiences[intent].add(row["device_id"])
    rows = collect_records(sketches.intent_audience_overlap_approx(spark, folder))
    pairs = [(row["intent_a"], row["intent_b"]) for row in rows]
    assert pairs == list(combinations(sketches.VERTICALS, 2))
    for row in rows:
        a = audiences[row["intent_a"]]
        b = audiences[row["intent_b"]]
        assert abs(row["devices_a"] - len(a)) <= 0.06 * len(a) + 2
        assert abs(row["devices_b"] - len(b)) <= 0.06 * len(b) + 2
        assert abs(row["devices_both"] - len(a & b)) <= 0.06 * len(a | b) + 2
