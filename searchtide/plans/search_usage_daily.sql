-- uses: computed_usage
SELECT * FROM computed_usage
UNION ALL BY NAME
SELECT * FROM usage_archive
