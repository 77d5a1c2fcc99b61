-- Each order counts in the four windows that cover its date.
SELECT sku_id, warehouse_id, window_start, window_start + 28 AS window_end, count(*) AS n_orders,
       sum(qty)::BIGINT AS requested_qty, max(qty) AS max_order_qty
FROM (
    SELECT sku_id, warehouse_id, requested_qty AS qty,
           date_trunc('week', order_date)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM (SELECT DISTINCT * FROM sales_orders WHERE requested_qty > 0)
)
GROUP BY sku_id, warehouse_id, window_start
