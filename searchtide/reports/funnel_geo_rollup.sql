-- uses: search_base
SELECT
    month_start,
    4 - bit_count(grouping(country_name, region_name, submarket_name, district_name))::INTEGER
        AS geo_level,
    country_name,
    region_name,
    submarket_name,
    district_name,
    count(DISTINCT search_id) AS search_sessions,
    count(DISTINCT search_id) FILTER (is_search_clicked = 1) AS search_clicked_sessions,
    count(DISTINCT search_id) FILTER (is_search_converted = 1) AS search_converted_sessions,
    count(DISTINCT search_id) FILTER (coalesce(num_store_results, 0) = 0) AS search_null_sessions
FROM (SELECT *, date_trunc('month', dte)::DATE AS month_start FROM search_base)
GROUP BY month_start, ROLLUP (country_name, region_name, submarket_name, district_name)
