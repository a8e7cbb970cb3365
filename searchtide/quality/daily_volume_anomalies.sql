-- uses: search_base
WITH daily AS (
    SELECT region_name, dte, count(DISTINCT search_id) AS sessions FROM search_base GROUP BY ALL
),
calendar AS (
    SELECT
        region_name,
        unnest((SELECT generate_series(min(dte) + 28, max(dte), INTERVAL 1 DAY) FROM daily))::DATE
            AS dte
    FROM (SELECT DISTINCT region_name FROM daily)
),
compared AS (
    SELECT
        calendar.dte,
        calendar.region_name,
        sum(if(daily.dte = calendar.dte, sessions, 0))::BIGINT AS search_sessions,
        sum(if(calendar.dte - daily.dte IN (7, 14, 21, 28), sessions, 0)) / 4 AS expected_sessions
    FROM calendar
    JOIN daily ON calendar.region_name IS NOT DISTINCT FROM daily.region_name
    GROUP BY ALL
)
SELECT
    *,
    (search_sessions - expected_sessions) ** 2 > 16 * greatest(expected_sessions, 1) AS is_anomaly
FROM compared
