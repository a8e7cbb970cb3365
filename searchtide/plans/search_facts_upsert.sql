SELECT
    search_event_id,
    min(loaded_at) OVER (PARTITION BY search_event_id) AS first_loaded_at,
    loaded_at,
    is_search_converted
FROM search_facts
QUALIFY row_number() OVER (
    PARTITION BY search_event_id ORDER BY loaded_at DESC, is_search_converted DESC NULLS LAST
) = 1
