-- uses: search_base, attribution_base
WITH placed AS (
    SELECT order_uuid, conversion_event_time, device_id
    FROM attribution_base
    WHERE order_uuid IS NOT NULL AND device_id IS NOT NULL
    QUALIFY
        row_number() OVER (PARTITION BY order_uuid ORDER BY conversion_event_time, device_id) = 1
),
credited AS (
    SELECT order_uuid, search_term
    FROM placed
    LEFT JOIN (SELECT * FROM search_base WHERE search_term IS NOT NULL) AS searches
        ON placed.device_id = searches.device_id
        AND search_event_start_ts
            BETWEEN conversion_event_time - INTERVAL 24 HOUR AND conversion_event_time
    QUALIFY row_number() OVER (
        PARTITION BY order_uuid
        ORDER BY search_event_start_ts DESC, search_event_id DESC, search_term DESC
    ) = 1
)
SELECT
    search_term,
    count(DISTINCT order_uuid) AS order_count,
    coalesce(sum(gmv), 0)::DECIMAL(31, 2) AS gmv
FROM credited
JOIN (SELECT DISTINCT order_uuid, delivery_id, gmv FROM attribution_base) USING (order_uuid)
GROUP BY ALL
