WITH loads (table_name, dte, loaded_at) AS (
    SELECT 'search_facts', search_event_start_ts::DATE, loaded_at FROM search_facts
    UNION ALL
    SELECT 'attribution_events', conversion_event_time::DATE, loaded_at FROM attribution_events
    UNION ALL
    SELECT 'daily_visitors', event_date, loaded_at FROM daily_visitors
)
SELECT
    table_name,
    dte,
    count(*) AS row_count,
    count(*) FILTER (loaded_at > (dte + 1) + TIME '16:00:00') AS late_rows,
    max(loaded_at::DATE - dte)::INTEGER AS max_delay_days
FROM loads
WHERE dte IS NOT NULL
GROUP BY ALL
