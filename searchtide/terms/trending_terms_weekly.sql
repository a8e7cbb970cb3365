-- uses: search_base
WITH weekly AS (
    SELECT
        date_trunc('week', dte)::DATE AS week_start,
        search_term,
        count(DISTINCT search_id) AS search_sessions
    FROM search_base
    WHERE search_id IS NOT NULL AND search_term <> ''
    GROUP BY ALL
),
compared AS (
    SELECT
        weekly.*,
        max(if(earlier.week_start = weekly.week_start - 7, earlier.search_sessions, 0))
            AS previous_sessions,
        count(earlier.week_start) = 0 AS is_new
    FROM weekly
    LEFT JOIN weekly AS earlier
        ON earlier.search_term = weekly.search_term AND earlier.week_start < weekly.week_start
    GROUP BY ALL
)
SELECT
    week_start,
    (row_number() OVER (
        PARTITION BY week_start ORDER BY search_sessions - previous_sessions DESC, search_term
    ))::INTEGER AS term_rank,
    search_term,
    search_sessions,
    previous_sessions,
    is_new
FROM compared
WHERE search_sessions > previous_sessions AND week_start > (SELECT min(week_start) FROM weekly)
QUALIFY term_rank <= 20
