-- uses: term_intent_flags, search_volume_bucket
SELECT
    search_term,
    flag_sets,
    (SELECT count(*) FROM term_scores WHERE lower(search_term) = terms.search_term) AS score_rows,
    search_sessions,
    search_sessions * (flag_sets - 1) AS extra_sessions
FROM (SELECT search_term, count(*) AS flag_sets FROM term_intent_flags GROUP BY ALL) AS terms
JOIN search_volume_bucket USING (search_term)
WHERE flag_sets > 1
