-- uses: search_base, search_volume_bucket
WITH terms AS (
    SELECT region_name, search_term, count(DISTINCT search_id) AS search_sessions
    FROM search_base
    GROUP BY ALL
),
cumulated AS (
    SELECT
        *,
        (sum(search_sessions) OVER (PARTITION BY region_name ORDER BY search_sessions DESC))::BIGINT
            AS volume_cum_sum,
        sum(search_sessions) OVER (PARTITION BY region_name) AS total
    FROM terms
)
SELECT
    cumulated.* EXCLUDE (total),
    CASE
        WHEN 100 * volume_cum_sum <= 57 * total THEN 'head'
        WHEN 100 * volume_cum_sum <= 80 * total THEN 'torso'
        WHEN 100 * volume_cum_sum <= 90 * total THEN 'tail'
        ELSE 'long tail'
    END AS volume_bucket,
    overall_bucket
FROM cumulated
LEFT JOIN (SELECT search_term, volume_bucket AS overall_bucket FROM search_volume_bucket)
    USING (search_term)
