-- uses: computed_usage
SELECT *, 'live' AS row_source FROM computed_usage
UNION ALL BY NAME
SELECT *, 'archive' AS row_source FROM usage_archive WHERE dte < DATE '2023-11-01'
