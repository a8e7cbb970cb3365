-- uses: search_base
WITH monthly AS (
    SELECT
        date_trunc('month', dte)::DATE AS month_start,
        submarket_name,
        search_term,
        count(DISTINCT search_id) AS search_sessions,
        count(DISTINCT search_id) FILTER (is_search_converted = 1) AS search_converted_sessions
    FROM search_base
    WHERE search_id IS NOT NULL AND search_term <> ''
    GROUP BY ALL
)
SELECT
    month_start,
    submarket_name,
    (row_number() OVER (
        PARTITION BY month_start, submarket_name ORDER BY search_sessions DESC, search_term
    ))::INTEGER AS term_rank,
    search_term,
    search_sessions,
    search_converted_sessions
FROM monthly
QUALIFY term_rank <= 10
