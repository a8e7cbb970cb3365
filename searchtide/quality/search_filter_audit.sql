SELECT
    search_event_start_ts::DATE AS dte,
    CASE
        WHEN search_event_start_ts IS NULL THEN 'no_time'
        WHEN search_event_start_ts < TIMESTAMP '2023-11-01' THEN 'before_cutoff'
        WHEN search_type IS NULL THEN 'no_type'
        WHEN regexp_matches(search_type, '(?s)bounced|addon|store.sugg') THEN 'excluded_type'
        WHEN experience IS DISTINCT FROM 'primary' THEN 'other_experience'
        WHEN session_id IS NULL OR search_term IS NULL OR device_id IS NULL THEN 'kept_without_id'
        ELSE 'kept'
    END AS outcome,
    count(*) AS row_count
FROM search_facts
GROUP BY ALL
