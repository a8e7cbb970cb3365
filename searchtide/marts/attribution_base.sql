-- uses: checkout_events, reported_stores
SELECT
    attribution_event_id,
    conversion_event_time,
    event_date,
    device_id,
    conversion_event_session_id,
    reported_stores.store_id AS new_vertical_store_id,
    product_feature,
    order_uuid,
    delivery_id,
    (gov::DECIMAL(19, 0) * 0.01)::DECIMAL(21, 2) AS gmv
FROM checkout_events
LEFT JOIN deliveries ON order_uuid = order_cart_uuid
LEFT JOIN reported_stores USING (store_id)
WHERE event_date >= DATE '2023-11-01'
    AND product_feature IN ('Autocomplete', 'Core Search', 'Cuisine Filter', 'Vertical Search')
