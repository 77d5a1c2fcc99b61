-- The mean size of each position's orders, of any date.
SELECT sku_id, warehouse_id, sum(requested_qty)::DOUBLE / count(*) AS mean_order_qty
FROM (SELECT DISTINCT * FROM sales_orders WHERE requested_qty > 0)
GROUP BY ALL
