-- Delivery rates per store.
-- uses: resolve_orders
SELECT store_id, count(*) AS n_orders,
       count(*) FILTER (actual_delivery_date <= promised_delivery_date) / count(*) AS on_time_rate,
       count(*) FILTER (fulfilled_qty = requested_qty) / count(*) AS in_full_rate,
       count(*) FILTER (actual_delivery_date <= promised_delivery_date AND fulfilled_qty = requested_qty) / count(*)
           AS otif_rate
FROM resolve_orders
WHERE year(order_date) = 2026 AND requested_qty > 0
GROUP BY ALL
