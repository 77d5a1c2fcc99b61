-- Daily stock with each row's place in the sorted table.
-- uses: daily_stock
SELECT *, row_number() OVER (ORDER BY sku_id, warehouse_id, snapshot_date) AS row_no FROM daily_stock
