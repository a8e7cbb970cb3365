-- uses: search_base, search_volume_bucket, term_intent_flags
SELECT
    dte, platform, district_name, search_type, origin, country_name, submarket_name, region_name,
    search_base.search_term, volume_bucket, is_user_id_null, flags.* EXCLUDE (search_term),
    count(DISTINCT search_id) AS search_sessions,
    count(DISTINCT search_id) FILTER (is_search_clicked = 1) AS search_clicked_sessions,
    count(DISTINCT search_id) FILTER (is_search_converted = 1) AS search_converted_sessions,
    count(DISTINCT search_id) FILTER (search_type = 'store_search') AS store_search_sessions,
    count(DISTINCT search_id)
        FILTER (search_type = 'store_search' AND coalesce(num_store_results, 0) = 0)
        AS store_search_null_sessions,
    count(DISTINCT search_id) FILTER (coalesce(num_store_results, 0) = 0) AS search_null_sessions,
    (sum(DISTINCT first_clicked_position) FILTER (is_search_clicked = 1))::BIGINT
        AS first_clicked_position_sum,
    (sum(DISTINCT first_converted_position) FILTER (is_search_converted = 1))::BIGINT
        AS first_converted_position_sum
FROM search_base
LEFT JOIN search_volume_bucket USING (search_term)
JOIN term_intent_flags AS flags ON search_base.search_term IS NOT DISTINCT FROM flags.search_term
GROUP BY ALL
