-- The stock of each position and day after its receipts and before its orders.
-- uses: daily_stock, daily_receipts
SELECT sku_id, warehouse_id, day AS order_date,
       coalesce(lag(theoretical_stock) OVER (PARTITION BY sku_id, warehouse_id ORDER BY day), greatest(opening_qty, 0))
           + coalesce(received_qty, 0) AS morning_qty
FROM (SELECT *, snapshot_date AS day FROM daily_stock)
LEFT JOIN opening_stock USING (sku_id, warehouse_id)
LEFT JOIN daily_receipts USING (sku_id, warehouse_id, day)
