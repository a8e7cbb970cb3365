-- uses: attribution_base
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY event_date, product_feature, delivery_id
            ORDER BY new_vertical_store_id NULLS LAST
        ) = 1 AS counts
    FROM attribution_base
)
SELECT
    event_date,
    product_feature,
    count(DISTINCT order_uuid) AS order_count,
    count(DISTINCT device_id) AS devices,
    coalesce(sum(gmv) FILTER (counts), 0)::DECIMAL(31, 2) AS gmv,
    coalesce(sum(gmv) FILTER (counts AND new_vertical_store_id IS NOT NULL), 0)::DECIMAL(31, 2)
        AS vertical_gmv
FROM numbered
GROUP BY ALL
