-- uses: search_base
WITH paused AS (
    SELECT *, search_event_start_ts - lag(search_event_start_ts) OVER in_order AS pause
    FROM search_base
    WHERE device_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY device_id ORDER BY search_event_start_ts)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTE)
            OVER (PARTITION BY device_id ORDER BY search_event_start_ts) AS burst
    FROM paused
)
SELECT
    device_id,
    min(search_event_start_ts) AS burst_start,
    max(search_event_start_ts) AS burst_end,
    count(DISTINCT search_event_id) AS searches,
    count(DISTINCT search_term) AS terms,
    count(*) FILTER (is_search_converted = 1) > 0 AS converted
FROM numbered
GROUP BY device_id, burst
