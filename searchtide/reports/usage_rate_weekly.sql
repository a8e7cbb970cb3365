-- uses: search_usage_daily
WITH weekly AS (
    SELECT
        date_trunc('week', dte)::DATE AS week_start,
        platform,
        coalesce(sum(daily_visits), 0)::BIGINT AS visits,
        coalesce(sum(visit_w_search_session), 0)::BIGINT AS search_visits,
        coalesce(sum(daily_search_order_devices), 0)::BIGINT AS order_visits,
        search_visits / nullif(visits, 0) AS search_rate,
        order_visits / nullif(visits, 0) AS order_rate
    FROM search_usage_daily
    GROUP BY week_start, platform
)
SELECT weekly.*, earlier.search_rate AS previous_search_rate
FROM weekly
LEFT JOIN weekly AS earlier
    ON earlier.week_start = weekly.week_start - 7
    AND earlier.platform IS NOT DISTINCT FROM weekly.platform
