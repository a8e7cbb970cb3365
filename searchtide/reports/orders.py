"""Orders and GMV attributed to search, with each delivery counted once."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from searchtide.functions.dates import interval_literal, time_bucket, week_start
from searchtide.marts.attribution import (
    STORE_VISIT_ID,
    get_checkouts_with_stores,
    aggregate_order_gmv,
    filter_reported_stores,
    get_search_checkouts,
    total_gmv,
)
from searchtide.marts.searches import normalise_searches
from searchtide.operators.combine import aggregate, union_all
from searchtide.operators.lookup import lookup
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sources.tables import Sources

# More slots reduce skew from high-volume devices, but replicate each order more times.
_SLOTS_PER_LOOKBACK = 6


def aggregate_value_by_feature(
    checkouts: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Aggregate `get_checkouts_with_stores` rows to orders, devices and GMV per day and feature."""
    keys = ["event_date", "product_feature"]
    orders = aggregate(
        checkouts,
        [*keys, "order_uuid"],
        {"is_vertical": "count(new_vertical_store_id) > 0"},
    )
    order_totals = aggregate(
        orders.join(aggregate_order_gmv(deliveries), "order_uuid", "left"),
        keys,
        {
            "order_count": "count(order_uuid)",
            "gmv": total_gmv(),
            "vertical_gmv": total_gmv("if(is_vertical, gmv, NULL)"),
        },
    )
    device_counts = aggregate(checkouts, keys, {"devices": "count(DISTINCT device_id)"})
    return order_totals.join(device_counts, keys).select(
        *keys, "order_count", "devices", "gmv", "vertical_gmv"
    )


def aggregate_traffic_by_business_line(
    sources: Sources, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate stores, store visits and GMV per week and business line.

    A store that belongs to two business lines counts in both.
    """
    keys = ["week_start", "business_line"]
    store_lines = filter_reported_stores(sources["vertical_stores"], rules).distinct()
    checkouts = lookup(
        get_search_checkouts(sources["attribution_events"], rules),
        store_lines,
        ["store_id"],
        "inner",
    ).selectExpr(
        "*",
        f"{week_start('event_date')} AS week_start",
        "store_id AS new_vertical_store_id",
    )
    visits = checkouts.selectExpr(*keys, "store_id", f"{STORE_VISIT_ID} AS visit_id")
    traffic = aggregate(
        visits,
        keys,
        {
            "stores": "count(DISTINCT store_id)",
            "nv_search_traffic": "count(DISTINCT visit_id)",
        },
    )
    orders = checkouts.select(*keys, "order_uuid").distinct()
    orders_with_gmv = orders.join(
        aggregate_order_gmv(sources["deliveries"]), "order_uuid", "left"
    )
    return traffic.join(aggregate(orders_with_gmv, keys, {"gmv": total_gmv()}), keys)


def attribute_orders_to_last_search(
    searches: DataFrame,
    checkouts: DataFrame,
    deliveries: DataFrame,
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Aggregate orders and GMV by the last term searched on the same device within `lookback`.

    This as-of join uses a union and a window partitioned by device and time slot, which avoids
    pairing searches with orders and spreads a high-volume device over many tasks. Each order is
    replicated to every slot in its lookback. Unmatched orders are grouped under a null term.
    """
    first_checkouts = aggregate(
        checkouts.filter("device_id IS NOT NULL"),
        ["order_uuid"],
        {
            "placed": "min(struct(conversion_event_time AS moment, device_id))",
            # Using an aggregate prevents predicate pushdown, which would parse the JSON again.
            "is_order": "count(order_uuid) > 0",
        },
    ).filter("is_order")
    slot = time_bucket("moment", lookback / _SLOTS_PER_LOOKBACK + timedelta.resolution)
    orders = first_checkouts.select("placed.*", "is_order", "order_uuid").selectExpr(
        "*", f"explode(sequence({slot} - {_SLOTS_PER_LOOKBACK}, {slot})) AS slot"
    )
    search_events = searches.filter(
        "device_id IS NOT NULL AND search_term IS NOT NULL"
    ).selectExpr(
        "device_id",
        "search_event_start_ts AS moment",
        "false AS is_order",
        "struct(search_event_start_ts AS moment, search_event_id, search_term) AS search",
    )
    window_spec = "PARTITION BY device_id, slot ORDER BY moment, is_order ROWS UNBOUNDED PRECEDING"
    timeline = union_all(
        [search_events.selectExpr("*", f"{slot} AS slot"), orders]
    ).selectExpr("*", f"max(search) OVER ({window_spec}) AS previous")
    within_lookback = f"previous.moment >= moment - {interval_literal(lookback)}"
    last_term = {
        "search_term": f"max(if({within_lookback}, previous, NULL)).search_term"
    }
    attributed = aggregate(timeline.filter("is_order"), ["order_uuid"], last_term).join(
        aggregate_order_gmv(deliveries), "order_uuid", "left"
    )
    return aggregate(
        attributed, ["search_term"], {"order_count": "count(*)", "gmv": total_gmv()}
    )


def attributed_gmv_daily(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the orders and GMV attributed to each search feature.

    One row per local day and feature. An order attributed to two features counts for both.
    """
    sources = Sources.from_folder(spark, data_dir)
    return aggregate_value_by_feature(
        get_checkouts_with_stores(sources, rules), sources["deliveries"]
    )


def vertical_traffic_by_line(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report search-driven traffic and GMV for grocery, retail and the other business lines.

    One row per week and business line.
    """
    return aggregate_traffic_by_business_line(
        Sources.from_folder(spark, data_dir), rules
    )


def term_gmv_last_search(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report orders and GMV per search term using last-touch attribution.

    One row per term, plus a null-term row for orders with no search in the preceding 24 hours.
    """
    sources = Sources.from_folder(spark, data_dir)
    return attribute_orders_to_last_search(
        normalise_searches(sources["search_facts"], rules),
        get_search_checkouts(sources["attribution_events"], rules),
        sources["deliveries"],
    )
