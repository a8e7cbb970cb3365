-- uses: reported_searches
SELECT
    search_id,
    count(DISTINCT (session_id, search_term, device_id)) AS triples,
    count(DISTINCT search_event_id) AS events,
    min(search_event_start_ts::DATE) AS first_dte,
    max(search_event_start_ts::DATE) AS last_dte
FROM reported_searches
WHERE search_id IS NOT NULL
GROUP BY search_id
HAVING triples > 1
