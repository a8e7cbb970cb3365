-- uses: reported_searches
WITH cleaned AS (
    SELECT
        * REPLACE (lower(trim(parent_term, ' ')) AS parent_term),
        lower(trim(search_term, ' ')) AS narrowed_term,
        num_results_on_submission AS num_store_results
    FROM reported_searches
)
SELECT
    parent_term,
    narrowed_term,
    count(DISTINCT search_id) AS search_sessions,
    count(DISTINCT search_id) FILTER (is_search_clicked = 1) AS search_clicked_sessions,
    count(DISTINCT search_id) FILTER (is_search_converted = 1) AS search_converted_sessions,
    count(DISTINCT search_id) FILTER (coalesce(num_store_results, 0) = 0) AS search_null_sessions
FROM cleaned
WHERE parent_term <> '' AND narrowed_term <> '' AND parent_term <> narrowed_term
GROUP BY ALL
