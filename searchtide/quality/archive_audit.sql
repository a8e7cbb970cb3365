WITH archived (table_name, dte, search_sessions, whole_row, key_columns) AS (
    SELECT
        'usage_archive', dte, search_sessions, to_json(usage_archive),
        json_array(platform, district_name, submarket_name, region_name)
    FROM usage_archive
    UNION ALL
    SELECT
        'dashboard_archive', dte, search_sessions, to_json(dashboard_archive),
        json_array(*COLUMNS(lambda name: NOT regexp_matches(name, '_(sessions|sum)$')))
    FROM dashboard_archive
)
SELECT
    table_name,
    dte,
    count(*) AS row_count,
    count(*) - count(DISTINCT whole_row) AS repeated_rows,
    count(*) - count(DISTINCT key_columns) AS repeated_keys,
    coalesce(sum(search_sessions), 0)::BIGINT AS search_sessions,
    dte >= DATE '2023-11-01' AS overlaps_live
FROM archived
GROUP BY ALL
