-- uses: search_base
WITH sessions AS (
    SELECT
        dte,
        platform,
        CASE
            WHEN bool_or(is_search_converted = 1) THEN 'converted'
            WHEN bool_or(is_search_clicked = 1) THEN 'clicked'
            WHEN bool_or(num_store_results <> 0) THEN 'abandoned'
            ELSE 'nothing_found'
        END AS outcome,
        count(DISTINCT search_term) AS terms
    FROM search_base
    WHERE device_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY dte, platform, device_id, session_id
)
SELECT
    dte,
    platform,
    outcome,
    count(*) AS app_sessions,
    avg(terms) AS mean_terms,
    count(*) / sum(count(*)) OVER (PARTITION BY dte, platform) AS session_share
FROM sessions
GROUP BY dte, platform, outcome
