-- Each order's latest report from its carrier.
SELECT * FROM delivery_events
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY recorded_at DESC, event_id DESC) = 1
