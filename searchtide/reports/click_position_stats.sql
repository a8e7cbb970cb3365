-- uses: search_base
WITH sessions AS (
    SELECT
        date_trunc('month', dte)::DATE AS month_start,
        platform,
        search_type,
        search_id,
        min(first_clicked_position) AS best
    FROM search_base
    WHERE is_search_clicked = 1 AND search_id IS NOT NULL AND first_clicked_position IS NOT NULL
    GROUP BY ALL
)
SELECT
    month_start,
    platform,
    search_type,
    count(*) AS clicked_sessions,
    avg(best) AS mean_position,
    list(best ORDER BY best)[(count(*) + 1) // 2] AS median_position,
    list(best ORDER BY best)[(9 * count(*) + 9) // 10] AS p90_position
FROM sessions
GROUP BY ALL
