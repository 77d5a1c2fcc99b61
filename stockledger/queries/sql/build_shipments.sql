-- The served orders with their latest report, numbered.
-- uses: resolve_orders, latest_reports
SELECT row_number() OVER (ORDER BY order_date, order_id) AS shipment_id, order_id, carrier_id, warehouse_id, store_id,
       ship_date, promised_delivery_date, r.actual_delivery_date, distance_km
FROM resolve_orders LEFT JOIN latest_reports r USING (order_id)
WHERE fulfilled_qty > 0
