-- uses: search_base, term_intents
SELECT
    date_trunc('week', dte)::DATE AS week_start,
    intent,
    count(DISTINCT search_id) AS search_sessions,
    count(DISTINCT search_id) FILTER (is_search_clicked = 1) AS search_clicked_sessions,
    count(DISTINCT search_id) FILTER (is_search_converted = 1) AS search_converted_sessions,
    count(DISTINCT search_id) FILTER (coalesce(num_store_results, 0) = 0) AS search_null_sessions,
    search_converted_sessions / nullif(search_sessions, 0) AS conversion_rate
FROM search_base
JOIN term_intents ON search_base.search_term IS NOT DISTINCT FROM term_intents.search_term
GROUP BY week_start, intent
