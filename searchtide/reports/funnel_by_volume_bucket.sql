-- uses: search_base, search_volume_bucket
WITH weekly AS (
    SELECT
        date_trunc('week', dte)::DATE AS week_start,
        volume_bucket,
        count(DISTINCT search_term) AS terms,
        count(DISTINCT search_id) AS search_sessions,
        count(DISTINCT search_id) FILTER (is_search_clicked = 1) AS search_clicked_sessions,
        count(DISTINCT search_id) FILTER (is_search_converted = 1) AS search_converted_sessions,
        count(DISTINCT search_id) FILTER (coalesce(num_store_results, 0) = 0)
            AS search_null_sessions
    FROM search_base
    LEFT JOIN search_volume_bucket USING (search_term)
    GROUP BY ALL
)
SELECT
    *,
    search_sessions / nullif(sum(search_sessions) OVER (PARTITION BY week_start), 0)
        AS session_share
FROM weekly
