-- uses: computed_dashboard
SELECT * FROM computed_dashboard
UNION ALL BY NAME
SELECT * FROM dashboard_archive
