-- The watched orders without a timely report of delivery.
-- uses: demand_orders
SELECT o.order_id, warehouse_id, promised_delivery_date + 2 AS deadline_date,
       count(DISTINCT event_id) AS n_timely_events, if(n_timely_events = 0, 'silent', 'undelivered') AS breach
FROM demand_orders o
LEFT JOIN delivery_events e
  ON e.order_id = o.order_id AND e.recorded_at::DATE BETWEEN order_date AND promised_delivery_date + 2
WHERE promised_delivery_date >= order_date
GROUP BY 1, 2, 3
HAVING count(actual_delivery_date) = 0
