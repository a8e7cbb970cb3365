"""Tests for business rules on handcrafted rows and for the core marts' query plans."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from searchtide import Rules, Sources
from searchtide.marts.attribution import attribution_base
from searchtide.marts.dashboard import dashboard_rows, build_term_labels
from searchtide.marts.intent import term_intent_flags
from searchtide.marts.searches import count_sessions, read_searches, search_base
from searchtide.marts.usage import build_usage_rows
from searchtide.marts.volume import assign_buckets, bucket_terms
from searchtide.operators.lineage import checkpoint
from searchtide.reports.orders import term_gmv_last_search
from tests.made_up import NOON, make_checkout, search, make_visit, write_tables
from tests.support import get_query_plan


def test_excluded_search_types_use_case_sensitive_wildcard_matching(spark, tmp_path):
    excluded = [
        "store_suggestion",
        "store-sugg",
        "store\nsugg",
        "store🌮sugg",
        "a_addon",
        None,
    ]
    included = ["storesuggest", "store__sugg", "Bounced_Search"]
    facts = [search(search_type=name) for name in excluded + included]
    base_df = search_base(spark, write_tables(tmp_path, search_facts=facts))
    assert [row.search_type for row in base_df.collect()] == included


def test_search_term_uses_normalised_parent_and_search_id_uses_raw_term(
    spark, tmp_path
):
    facts = [search(parent_term="  PHỞ\t ", search_query="p", search_term=" Beef Phở")]
    row = search_base(spark, write_tables(tmp_path, search_facts=facts)).first()
    assert (row.search_term, row.search_id) == ("phở\t", "s Beef Phởd")


def test_core_search_mapping_takes_precedence_over_cuisine_suggestion(spark, tmp_path):
    search_types = ["core_search", "vertical_search"]
    facts = [
        search(search_type=name, suggestion_type="cuisine_filter")
        for name in search_types
    ]
    facts.append(search(search_type="vertical_search", suggestion_type="recent"))
    rows = search_base(spark, write_tables(tmp_path, search_facts=facts)).collect()
    assert [row.search_type for row in rows] == [
        "store_search",
        "cuisine_filter",
        search_types[1],
    ]


def test_retains_checkouts_with_excluded_or_null_business_line(spark, tmp_path):
    lines = ["Grocery", "packages", "Packages", "Cannabis", None]
    source_dir = write_tables(
        tmp_path,
        attribution_events=[make_checkout(store_id=store_id) for store_id in range(6)],
        vertical_stores=[
            {"store_id": n, "business_line": line} for n, line in enumerate(lines)
        ],
    )
    store_ids = [
        row.new_vertical_store_id
        for row in attribution_base(spark, source_dir).collect()
    ]
    assert store_ids == [0, 1, None, None, None, None]


def test_order_uuid_is_parsed_only_from_a_single_valid_json_object(spark, tmp_path):
    valid = '{"order_uuid":"x"}'
    # Deliberately malformed.
    invalid = [
        valid + suffix
        for suffix in (",{}] junk", "]", ",{}", valid, ',{"order_uuid":null}]')
    ]
    events = [
        make_checkout(conversion_event_properties=text)
        for text in (f" {valid}\n", *invalid)
    ]
    base_df = attribution_base(spark, write_tables(tmp_path, attribution_events=events))
    assert [row.order_uuid for row in base_df.collect()] == ["x", *[None] * 5]


def test_last_search_attribution_uses_inclusive_24_hour_lookback_and_breaks_ties(
    spark, tmp_path
):
    day = timedelta(days=1)
    microsecond = timedelta.resolution
    searches = [
        ("edge", -day, 1, "a day before"),
        ("outside", -day - microsecond, 1, "too early"),
        ("outside", microsecond, 1, "too late"),
        ("tied", -microsecond, 9, "earlier"),
        ("tied", timedelta(), 1, "z: lower id"),
        ("tied", timedelta(), 2, "a: lower term"),
        ("tied", timedelta(), 2, "b: wins"),
    ]
    facts = [
        search(
            device_id=device,
            search_event_start_ts=NOON + offset,
            search_event_id=event_id,
            search_term=term,
        )
        for device, offset, event_id, term in searches
    ]
    events = [
        make_checkout(device, device_id=device)
        for device in ("edge", "outside", "tied")
    ]
    source_dir = write_tables(tmp_path, search_facts=facts, attribution_events=events)
    orders_by_term = dict(term_gmv_last_search(spark, source_dir).drop("gmv").collect())
    assert orders_by_term == {"a day before": 1, None: 1, "b: wins": 1}


def test_checkout_dates_use_local_time_across_dst_transitions(spark, tmp_path):
    expected_dates = {
        datetime(2023, 11, 1, 7): date(2023, 11, 1),
        datetime(2023, 11, 6, 7, 59, 59, 999999): date(2023, 11, 5),
        datetime(2024, 1, 1, 7, 59): date(2023, 12, 31),
        datetime(2024, 3, 11, 7): date(2024, 3, 11),
    }
    before_cutoff = datetime(2023, 11, 1, 6, 59, 59, 999999)
    events = [
        make_checkout(conversion_event_time=ts)
        for ts in [before_cutoff, *expected_dates]
    ]
    base_df = attribution_base(spark, write_tables(tmp_path, attribution_events=events))
    assert (
        dict(base_df.select("conversion_event_time", "event_date").collect())
        == expected_dates
    )


def test_order_value_preserves_precision_at_max_bigint(spark, tmp_path):
    deliveries = [{"delivery_id": 1, "order_cart_uuid": "o1", "gov": 2**63 - 1}]
    source_dir = write_tables(
        tmp_path, attribution_events=[make_checkout()], deliveries=deliveries
    )
    assert attribution_base(spark, source_dir).first().gmv == Decimal(
        "92233720368547758.07"
    )


def test_only_item_and_restaurant_thresholds_are_exclusive(spark, tmp_path):
    scores = [
        {
            "search_term": "PIZZA",
            "item_score": 0.7,
            "rx_score": 0.005,
            "pet_score": 0.005,
        }
    ]
    source_dir = write_tables(tmp_path, search_facts=[search()], term_scores=scores)
    assert term_intent_flags(spark, source_dir).collect() == [
        ("pizza", "store", 0, 1, 0, 0, 0, 1, 0)
    ]


@pytest.mark.parametrize(
    ("sessions", "wanted"),
    [
        ([57, 23, 10, 9, 1], ["head", "torso", "tail", "long tail", "long tail"]),
        ([58, 16, 16, 10], ["torso", "tail", "tail", "long tail"]),
        ([0, 0], ["head", "head"]),
    ],
)
def test_bucket_upper_bounds_are_inclusive_and_ties_share_a_bucket(
    spark, sessions, wanted
):
    volumes_df = spark.createDataFrame(
        enumerate(sessions), "search_term int, search_sessions long"
    )
    buckets_df = assign_buckets(volumes_df).orderBy("search_term")
    assert [row.volume_bucket for row in buckets_df.collect()] == wanted


def test_search_id_shared_across_devices_counts_once_per_group(spark, tmp_path):
    source_dir = write_tables(
        tmp_path,
        search_facts=[
            search(),
            search(search_term="pizz", device_id="ad", is_search_clicked=1),
        ],
        daily_visitors=[
            make_visit(platform="both"),
            make_visit(platform="both", device_id="ad"),
            make_visit(platform="first"),
        ],
    )
    usage_df = build_usage_rows(Sources.from_folder(spark, source_dir)).select(
        "platform",
        "visit_w_search_session",
        "search_sessions",
        "search_clicked_sessions",
    )
    assert sorted(usage_df.collect()) == [("both", 2, 1, 1), ("first", 1, 1, 0)]


def test_rules_load_from_toml():
    rules = Rules.from_toml(
        "cutoff = 2024-02-01\nitem_threshold = 0.6\nbucket_shares = [0.5, 0.7, 0.95]"
    )
    shares = (Decimal("0.5"), Decimal("0.7"), Decimal("0.95"))
    assert rules == Rules(
        cutoff=date(2024, 2, 1), item_threshold=0.6, bucket_shares=shares
    )
    with pytest.raises(ValueError, match="rising"):
        replace(rules, bucket_shares=shares[::-1])


def test_scans_push_down_cutoff_filter_and_prune_columns(spark, sample_dir, capsys):
    count_sessions(read_searches(spark, sample_dir), ["search_term"]).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(search_event_start_ts,2023-11-01T00:00)" in plan
    assert "platform" not in plan

    attribution_base(spark, sample_dir).explain("formatted")
    assert (
        "GreaterThanOrEqual(conversion_event_time,2023-11-01T07:00)"
        in capsys.readouterr().out
    )


def test_usage_plan_avoids_expand_json_parsing_and_single_partition(
    spark, sample_dir, capsys
):
    plan = get_query_plan(
        build_usage_rows(Sources.from_folder(spark, sample_dir)), capsys
    )
    assert not any(node in plan for node in ("Expand", "from_json", "SinglePartition"))


def test_dashboard_plan_scans_once_without_expand_or_sort_aggregate(
    spark, sample_dir, capsys
):
    base_df = search_base(spark, sample_dir)
    labels_df = build_term_labels(
        bucket_terms(base_df), Sources.from_folder(spark, sample_dir)["term_scores"]
    )
    plan = get_query_plan(dashboard_rows(base_df, checkpoint(labels_df)), capsys)
    assert plan.count("FileScan parquet [search_event_start_ts") == 1
    assert not any(
        node in plan for node in ("Expand", "SortAggregate", "SinglePartition")
    )
