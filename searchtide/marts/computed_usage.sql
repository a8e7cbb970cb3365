-- uses: search_base, attribution_base
WITH visits AS (
    SELECT DISTINCT
        event_date AS dte, platform, district_name, submarket_name, region_name, device_id
    FROM daily_visitors
    WHERE event_date >= DATE '2023-11-01'
),
searches AS (SELECT * FROM search_base),
orders AS (SELECT event_date AS dte, * FROM attribution_base),
activity AS (
    SELECT *, true AS is_search FROM searches
    UNION ALL BY NAME
    SELECT *, false AS is_search FROM orders
)
SELECT
    visits.* EXCLUDE (device_id),
    count(DISTINCT device_id) AS daily_visits,
    count(DISTINCT device_id) FILTER (is_search) AS visit_w_search_session,
    count(DISTINCT search_id) AS search_sessions,
    count(DISTINCT search_id) FILTER (is_search_clicked = 1) AS search_clicked_sessions,
    count(DISTINCT search_id) FILTER (is_search_converted = 1) AS search_converted_sessions,
    count(DISTINCT search_id)
        FILTER (search_type = 'store_search' AND coalesce(num_store_results, 0) = 0)
        AS search_null_sessions,
    (sum(DISTINCT first_clicked_position) FILTER (is_search_clicked = 1))::BIGINT
        AS first_clicked_position_sum,
    (sum(DISTINCT first_converted_position) FILTER (is_search_converted = 1))::BIGINT
        AS first_converted_position_sum,
    count(DISTINCT device_id) FILTER (NOT is_search) AS daily_search_order_devices,
    count(DISTINCT conversion_event_session_id || device_id || new_vertical_store_id)
        AS nv_search_traffic
FROM visits
LEFT JOIN activity USING (dte, device_id)
GROUP BY ALL
