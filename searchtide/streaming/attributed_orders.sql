-- uses: attribution_base
SELECT
    order_uuid,
    min(conversion_event_time) AS first_event_time,
    arg_min(event_date, conversion_event_time) AS event_date,
    count(DISTINCT product_feature) AS features,
    (sum(gmv) FILTER (counts))::DECIMAL(31, 2) AS gmv,
    count(new_vertical_store_id) > 0 AS is_vertical
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_uuid, delivery_id) = 1 AS counts
    FROM attribution_base
)
WHERE order_uuid IS NOT NULL
GROUP BY ALL
