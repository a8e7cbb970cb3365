-- uses: search_base, attribution_base
SELECT
    search_event_id,
    attribution_event_id,
    min(epoch_us(conversion_event_time) - epoch_us(search_event_start_ts)) // 1000000
        AS delay_seconds
FROM search_base
JOIN attribution_base
    ON search_base.device_id = attribution_base.device_id
    AND session_id = conversion_event_session_id
    AND conversion_event_time
        BETWEEN search_event_start_ts AND search_event_start_ts + INTERVAL 60 MINUTE
GROUP BY ALL
