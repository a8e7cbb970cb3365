-- uses: computed_dashboard
SELECT *, 'live' AS row_source FROM computed_dashboard
UNION ALL BY NAME
SELECT *, 'archive' AS row_source FROM dashboard_archive WHERE dte < DATE '2023-11-01'
