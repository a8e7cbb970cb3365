"""Declared schemas of the nine source tables. Timestamps are UTC, stored without a time zone."""

SCHEMAS = {
    "search_facts": """
        search_event_id bigint, search_event_start_ts timestamp_ntz, search_date date,
        session_id string, device_id string,
        parent_term string, search_query string, search_term string,
        search_type string, suggestion_type string,
        is_search_clicked int, first_clicked_card_vertical_position bigint,
        is_search_converted int, first_converted_vertical_position bigint,
        num_results_on_submission bigint, platform string, search_origin string,
        country_name string, region_name string, submarket_name string, district_id bigint,
        experience string, is_user_id_null int, loaded_at timestamp_ntz
    """,
    "districts": "district_id bigint, district_name string",
    "term_scores": """
        search_term string, item_score double, rx_score double, convenience_score double,
        grocery_score double, alcohol_score double, pet_score double,
        other_vertical_score double, loaded_at timestamp_ntz
    """,
    "daily_visitors": """
        event_date date, device_id string, platform string,
        district_name string, submarket_name string, region_name string, loaded_at timestamp_ntz
    """,
    "attribution_events": """
        attribution_event_id bigint, conversion_event_time timestamp_ntz, device_id string,
        conversion_event_session_id string, product_feature string,
        conversion_event_label string, conversion_event_properties string,
        store_id bigint, loaded_at timestamp_ntz
    """,
    "deliveries": "delivery_id bigint, order_cart_uuid string, gov bigint",
    "vertical_stores": "store_id bigint, business_line string",
    "usage_archive": """
        dte date, platform string, district_name string, submarket_name string,
        region_name string, daily_visits bigint, visit_w_search_session bigint,
        search_sessions bigint, search_clicked_sessions bigint,
        search_converted_sessions bigint, search_null_sessions bigint,
        first_clicked_position_sum bigint, first_converted_position_sum bigint,
        daily_search_order_devices bigint, nv_search_traffic bigint
    """,
    "dashboard_archive": """
        dte date, platform string, district_name string, search_type string, origin string,
        country_name string, submarket_name string, region_name string, search_term string,
        volume_bucket string, is_user_id_null int, item_store_intention string,
        is_rx_intention int, is_non_rx_intention int, is_conv_intention int,
        is_groc_intention int, is_alc_intention int, is_pet_intention int,
        is_other_vertical_intention int, search_sessions bigint, search_clicked_sessions bigint,
        search_converted_sessions bigint, store_search_sessions bigint,
        search_null_sessions bigint, first_clicked_position_sum bigint,
        first_converted_position_sum bigint
    """,
}

SOURCE_TABLES = tuple(SCHEMAS)
COLUMNS = {
    name: [field.split()[0] for field in ddl.split(",")]
    for name, ddl in SCHEMAS.items()
}
