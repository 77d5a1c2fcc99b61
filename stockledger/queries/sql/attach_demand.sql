-- The mean order size of every active position, 5 without sales.
-- uses: active_keys, mean_order_size
SELECT sku_id, warehouse_id, coalesce(mean_order_qty, 5) AS mean_order_qty
FROM active_keys LEFT JOIN mean_order_size USING (sku_id, warehouse_id)
