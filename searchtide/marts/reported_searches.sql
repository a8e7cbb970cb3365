-- Raw searches of the reported period, storefront and types, with their search id.
SELECT *, session_id || search_term || device_id AS search_id
FROM search_facts
WHERE search_event_start_ts >= TIMESTAMP '2023-11-01'
    AND experience = 'primary'
    AND NOT regexp_matches(search_type, '(?s)bounced|addon|store.sugg')
