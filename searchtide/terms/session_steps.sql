-- uses: search_base
SELECT
    search_term,
    converted,
    lead(search_term) OVER in_session AS next_term,
    lead(converted) OVER in_session AS next_converted
FROM (
    SELECT
        device_id, session_id, search_event_start_ts, search_event_id, search_term,
        count(*) FILTER (is_search_converted = 1) > 0 AS converted
    FROM search_base
    WHERE device_id IS NOT NULL AND session_id IS NOT NULL AND search_term IS NOT NULL
    GROUP BY ALL
)
WINDOW in_session AS (
    PARTITION BY device_id, session_id ORDER BY search_event_start_ts, search_event_id, search_term
)
