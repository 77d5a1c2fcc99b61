-- Demand per position and day.
-- uses: demand_orders
SELECT sku_id, warehouse_id, order_date AS day, count(*) AS n_orders, sum(requested_qty)::BIGINT AS requested_qty
FROM demand_orders
GROUP BY ALL
