-- uses: search_base, computed_usage, computed_dashboard
WITH sessions AS (
    SELECT dte, search_id, bool_or(event_date IS NOT NULL) AS visited
    FROM search_base
    LEFT JOIN (SELECT DISTINCT event_date, device_id FROM daily_visitors) AS visits
        ON dte = event_date AND search_base.device_id = visits.device_id
    GROUP BY ALL
)
SELECT
    dte,
    count(search_id) AS search_sessions,
    count(search_id) FILTER (NOT visited) AS sessions_without_visit,
    (SELECT coalesce(sum(search_sessions), 0) FROM computed_usage WHERE dte = sessions.dte)::BIGINT
        AS usage_sessions,
    (SELECT sum(search_sessions) FROM computed_dashboard WHERE dte = sessions.dte)::BIGINT
        AS dashboard_sessions
FROM sessions
GROUP BY dte
