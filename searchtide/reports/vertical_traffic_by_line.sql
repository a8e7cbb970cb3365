-- uses: attribution_base, reported_stores
WITH numbered AS (
    SELECT
        *,
        date_trunc('week', event_date)::DATE AS week_start,
        row_number() OVER (PARTITION BY week_start, business_line, delivery_id) = 1 AS counts
    FROM attribution_base
    JOIN reported_stores ON new_vertical_store_id = store_id
)
SELECT
    week_start,
    business_line,
    count(DISTINCT store_id) AS stores,
    count(DISTINCT conversion_event_session_id || device_id || store_id) AS nv_search_traffic,
    coalesce(sum(gmv) FILTER (counts), 0)::DECIMAL(31, 2) AS gmv
FROM numbered
GROUP BY ALL
