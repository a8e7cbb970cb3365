-- uses: search_base
WITH searches AS (
    SELECT * FROM search_base WHERE search_type = 'store_search' AND search_id IS NOT NULL
),
terms AS (
    SELECT
        submarket_name,
        search_term,
        count(DISTINCT search_id) AS store_search_sessions,
        count(DISTINCT search_id) FILTER (coalesce(num_store_results, 0) = 0)
            AS store_search_null_sessions
    FROM searches
    GROUP BY ALL
)
SELECT
    *,
    store_search_null_sessions / store_search_sessions AS null_rate,
    EXISTS (
        FROM searches
        WHERE search_term = terms.search_term
            AND num_store_results > 0
            AND submarket_name IS DISTINCT FROM terms.submarket_name
    ) AS found_elsewhere
FROM terms
WHERE store_search_null_sessions > 0
