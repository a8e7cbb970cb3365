-- Successful checkouts with their local date and order.
SELECT
    *,
    (conversion_event_time AT TIME ZONE 'UTC' AT TIME ZONE 'America/Los_Angeles')::DATE
        AS event_date,
    json_extract_string(try_cast(conversion_event_properties AS JSON), '$.order_uuid') AS order_uuid
FROM attribution_events
WHERE conversion_event_label = 'checkout_success'
