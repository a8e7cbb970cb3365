-- uses: search_base
SELECT
    date_trunc('hour', search_event_start_ts) - to_hours(hours_back) AS window_start,
    platform,
    count(DISTINCT search_id) AS store_search_sessions,
    count(DISTINCT search_id) FILTER (coalesce(num_store_results, 0) = 0)
        AS store_search_null_sessions,
    store_search_null_sessions / store_search_sessions AS null_rate
FROM (SELECT *, unnest([0, 1, 2]) AS hours_back FROM search_base)
WHERE search_type = 'store_search' AND search_id IS NOT NULL
GROUP BY window_start, platform
