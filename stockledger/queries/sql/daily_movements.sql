-- Receipts and demand of every active position on every day.
-- uses: daily_spine, daily_receipts, daily_demand
SELECT sku_id, warehouse_id, day AS movement_date,
       coalesce(n_receipts, 0) AS n_receipts, coalesce(received_qty, 0) AS received_qty,
       coalesce(n_orders, 0) AS n_orders, coalesce(requested_qty, 0) AS requested_qty
FROM (SELECT sku_id, warehouse_id, snapshot_date AS day FROM daily_spine)
LEFT JOIN daily_receipts USING (sku_id, warehouse_id, day)
LEFT JOIN daily_demand USING (sku_id, warehouse_id, day)
