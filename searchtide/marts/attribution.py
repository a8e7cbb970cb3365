"""Checkouts attributed to search, enriched with order and store data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from searchtide.functions.dates import local_date, on_or_after
from searchtide.functions.text import composite_id, json_field
from searchtide.operators.combine import aggregate
from searchtide.operators.lookup import lookup, lookup_many
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sources.tables import Sources

ORDER_ID = json_field("conversion_event_properties", "order_uuid")
# A store visit is one app session on one device with a checkout at one vertical store.
STORE_VISIT_ID = composite_id(
    "conversion_event_session_id", "device_id", "new_vertical_store_id"
)


def get_search_checkouts(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter batch or streaming events to search-attributed checkouts and add the local date."""
    attributed = events.filter(
        (col("conversion_event_label") == rules.checkout_label)
        & col("product_feature").isin(*rules.search_features)
    ).filter(on_or_after("conversion_event_time", rules.local_zone, rules.cutoff))
    return attributed.selectExpr(
        "attribution_event_id",
        "conversion_event_time",
        f"{local_date('conversion_event_time', rules.local_zone)} AS event_date",
        "device_id",
        "conversion_event_session_id",
        "store_id",
        "product_feature",
        f"{ORDER_ID} AS order_uuid",
    )


def filter_reported_stores(
    stores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter vertical stores to reported business lines, preserving duplicates."""
    business_line = col("business_line")
    return stores.filter(
        business_line.isNotNull() & ~business_line.isin(*rules.excluded_business_lines)
    )


def get_checkouts_with_stores(
    sources: Sources, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per search checkout, with a null `new_vertical_store_id` for restaurants."""
    stores = _get_vertical_store_ids(sources, rules).distinct()
    return lookup(
        get_search_checkouts(sources["attribution_events"], rules), stores, ["store_id"]
    )


def get_delivery_gmv(deliveries: DataFrame) -> DataFrame:
    """Return deliveries that have an order id, with their value in currency units as `gmv`."""
    return deliveries.filter("order_cart_uuid IS NOT NULL").selectExpr(
        "order_cart_uuid AS order_uuid",
        "delivery_id",
        "CAST(gov * 0.01 AS decimal(21, 2)) AS gmv",
    )


def aggregate_order_gmv(deliveries: DataFrame) -> DataFrame:
    """Sum delivery GMV to one row per order, so that joins do not double count."""
    return aggregate(get_delivery_gmv(deliveries), ["order_uuid"], {"gmv": "sum(gmv)"})


def total_gmv(gmv: str = "gmv") -> str:
    """Return a SQL aggregate expression that sums GMV, defaulting to 0."""
    return f"CAST(coalesce(sum({gmv}), 0) AS decimal(31, 2))"


def build_attribution_rows(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one row per search checkout, order delivery and store listing.

    Checkouts with multiple deliveries or listings fan out. To avoid double counting, reports that
    sum values use `get_checkouts_with_stores` and `aggregate_order_gmv` instead.
    """
    checkouts = get_search_checkouts(sources["attribution_events"], rules)
    with_stores = lookup_many(
        checkouts, _get_vertical_store_ids(sources, rules), ["store_id"]
    )
    deliveries = get_delivery_gmv(sources["deliveries"])
    return lookup_many(
        with_stores, deliveries, ["order_uuid"], skew_of=checkouts
    ).selectExpr(
        "attribution_event_id",
        "conversion_event_time",
        "event_date",
        "device_id",
        "conversion_event_session_id",
        "new_vertical_store_id",
        "product_feature",
        "order_uuid",
        "delivery_id",
        "gmv",
    )


def attribution_base(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all search-attributed checkouts with their order, GMV and store.

    The grain is one row per checkout, delivery and store listing; see `build_attribution_rows`.
    """
    return build_attribution_rows(Sources.from_folder(spark, data_dir), rules)


def _get_vertical_store_ids(sources: Sources, rules: Rules) -> DataFrame:
    stores = filter_reported_stores(sources["vertical_stores"], rules)
    return stores.selectExpr("store_id", "store_id AS new_vertical_store_id")
