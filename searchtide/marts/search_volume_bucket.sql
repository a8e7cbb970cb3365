-- uses: search_base
SELECT
    search_term,
    search_sessions,
    volume_cum_sum,
    CASE
        WHEN 100 * volume_cum_sum <= 57 * total THEN 'head'
        WHEN 100 * volume_cum_sum <= 80 * total THEN 'torso'
        WHEN 100 * volume_cum_sum <= 90 * total THEN 'tail'
        ELSE 'long tail'
    END AS volume_bucket
FROM (
    SELECT
        *,
        (sum(search_sessions) OVER (ORDER BY search_sessions DESC))::BIGINT AS volume_cum_sum,
        sum(search_sessions) OVER () AS total
    FROM (
        SELECT search_term, count(DISTINCT search_id) AS search_sessions
        FROM search_base
        GROUP BY ALL
    )
)
