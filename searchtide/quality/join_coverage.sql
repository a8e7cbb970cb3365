-- uses: search_base, checkout_events, reported_stores
WITH probes (join_name, has_key, matches) AS (
    SELECT 'district', district_id IS NOT NULL,
        (SELECT count(*) FROM districts WHERE district_id = search_facts.district_id)
    FROM search_facts
    UNION ALL
    SELECT 'delivery', order_uuid IS NOT NULL,
        (SELECT count(*) FROM deliveries WHERE order_cart_uuid = order_uuid)
    FROM checkout_events
    UNION ALL
    SELECT 'store', store_id IS NOT NULL,
        (SELECT count(*) FROM reported_stores WHERE store_id = checkout_events.store_id)
    FROM checkout_events
    UNION ALL
    SELECT 'score', search_term IS NOT NULL,
        (SELECT count(*) FROM term_scores WHERE lower(search_term) = search_base.search_term)
    FROM search_base
)
SELECT
    join_name,
    count(matches) AS left_rows,
    count(*) FILTER (NOT has_key) AS null_key_rows,
    count(*) FILTER (has_key AND matches = 0) AS unmatched_rows,
    count(*) FILTER (matches > 1) AS multi_match_rows,
    coalesce(sum(if(matches = 0, 1, matches)), 0)::BIGINT AS joined_rows
FROM (VALUES ('district'), ('delivery'), ('store'), ('score')) AS joins (join_name)
LEFT JOIN probes USING (join_name)
GROUP BY ALL
