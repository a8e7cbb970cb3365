-- uses: search_base
WITH terms AS (
    SELECT
        date_trunc('month', dte)::DATE AS month_start,
        search_term,
        count(DISTINCT search_id) AS search_sessions
    FROM search_base
    GROUP BY ALL
),
cumulated AS (
    SELECT
        *,
        sum(search_sessions) OVER (PARTITION BY month_start ORDER BY search_sessions DESC)
            AS volume_cum_sum,
        sum(search_sessions) OVER (PARTITION BY month_start) AS total
    FROM terms
),
buckets AS (
    SELECT
        *,
        (month_start + INTERVAL 1 MONTH)::DATE AS next_month,
        CASE
            WHEN 100 * volume_cum_sum <= 57 * total THEN 'head'
            WHEN 100 * volume_cum_sum <= 80 * total THEN 'torso'
            WHEN 100 * volume_cum_sum <= 90 * total THEN 'tail'
            ELSE 'long tail'
        END AS volume_bucket
    FROM cumulated
),
moves AS (
    SELECT
        coalesce(later.month_start, earlier.next_month) AS month_start,
        coalesce(earlier.volume_bucket, 'absent') AS from_bucket,
        coalesce(later.volume_bucket, 'absent') AS to_bucket,
        count(*) AS terms,
        coalesce(sum(later.search_sessions), 0)::BIGINT AS search_sessions
    FROM buckets AS earlier
    FULL JOIN buckets AS later
        ON earlier.next_month = later.month_start
        AND earlier.search_term IS NOT DISTINCT FROM later.search_term
    GROUP BY ALL
)
SELECT *
FROM moves
WHERE month_start IN (SELECT month_start FROM terms)
    AND month_start > (SELECT min(month_start) FROM terms)
