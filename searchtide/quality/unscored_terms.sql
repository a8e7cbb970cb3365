-- uses: search_base, search_volume_bucket
SELECT search_term, search_sessions, volume_bucket, min(dte) AS first_dte, max(dte) AS last_dte
FROM search_volume_bucket AS terms
JOIN search_base USING (search_term)
WHERE NOT EXISTS (FROM term_scores WHERE lower(search_term) = terms.search_term)
GROUP BY ALL
