SELECT table_name, CAST(loaded_at AS DATE) AS load_date, count(*) AS row_count,
       max(loaded_at) AS last_loaded_at, min(dte) AS first_dte, max(dte) AS last_dte
FROM (
    SELECT 'search_facts' AS table_name, loaded_at, CAST(search_event_start_ts AS DATE) AS dte
    FROM search_facts
    UNION ALL
    SELECT 'attribution_events', loaded_at, CAST(conversion_event_time AS DATE)
    FROM attribution_events
    UNION ALL
    SELECT 'daily_visitors', loaded_at, event_date FROM daily_visitors
)
GROUP BY ALL
