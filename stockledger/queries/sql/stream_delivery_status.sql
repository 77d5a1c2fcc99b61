-- The state that each order's latest report describes.
-- uses: latest_reports
SELECT order_id, event_id, carrier_id, ship_date, actual_delivery_date, distance_km, recorded_at,
       CASE WHEN actual_delivery_date IS NOT NULL THEN 'delivered' WHEN ship_date IS NOT NULL THEN 'shipped'
            ELSE 'unknown' END AS delivery_status
FROM latest_reports
