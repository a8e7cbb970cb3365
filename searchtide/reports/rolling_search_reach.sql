-- uses: search_base
WITH active AS (
    SELECT DISTINCT dte AS searched_on, device_id FROM search_base WHERE device_id IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(searched_on), max(searched_on), INTERVAL 1 DAY))::DATE AS dte
    FROM active
)
SELECT
    dte,
    count(DISTINCT device_id) FILTER (searched_on = dte) AS devices_1d,
    count(DISTINCT device_id) FILTER (searched_on > dte - 7) AS devices_7d,
    count(DISTINCT device_id) AS devices_28d
FROM calendar
LEFT JOIN active ON searched_on BETWEEN dte - 27 AND dte
GROUP BY ALL
