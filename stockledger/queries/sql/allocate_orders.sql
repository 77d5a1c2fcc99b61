-- Each order takes what the day's earlier orders left of the morning's stock.
-- uses: demand_orders, morning_stock
SELECT *, least(requested_qty, available_qty) AS fulfilled_qty
FROM (
    SELECT order_id, sku_id, warehouse_id, order_date, requested_qty,
           greatest(0, morning_qty + requested_qty - sum(requested_qty) OVER same_day)::BIGINT AS available_qty
    FROM demand_orders JOIN morning_stock USING (sku_id, warehouse_id, order_date)
    WINDOW same_day AS (PARTITION BY sku_id, warehouse_id, order_date ORDER BY order_id)
)
