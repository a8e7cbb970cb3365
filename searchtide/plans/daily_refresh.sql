-- uses: search_volume_bucket, search_usage_daily, search_dashboard
SELECT
    'search_volume_bucket' AS table_name,
    count(*) AS row_count,
    4 AS column_count,
    coalesce(sum(search_sessions), 0)::BIGINT AS search_sessions,
    NULL::DATE AS first_dte,
    NULL::DATE AS last_dte
FROM search_volume_bucket
HAVING EXISTS (FROM term_scores)
UNION ALL
SELECT
    'search_usage_daily', count(*), 15, coalesce(sum(search_sessions), 0)::BIGINT,
    min(dte), max(dte)
FROM search_usage_daily
UNION ALL
SELECT
    'search_dashboard', count(*), 27, coalesce(sum(search_sessions), 0)::BIGINT,
    min(dte), max(dte)
FROM search_dashboard
HAVING EXISTS (FROM term_scores)
