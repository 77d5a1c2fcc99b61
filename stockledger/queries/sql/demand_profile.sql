-- Order and unit rates per position.
-- uses: demand_orders
SELECT sku_id, warehouse_id, count(*) AS n_orders, sum(o.requested_qty)::BIGINT AS requested_qty,
       count(*) * 30 / 365 AS orders_per_30_days, sum(o.requested_qty) / 365 AS units_per_day
FROM demand_orders o
GROUP BY ALL
