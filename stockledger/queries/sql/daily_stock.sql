-- Book stock, stepped through one day at a time.
-- uses: active_keys, daily_movements
WITH RECURSIVE stock AS (
    SELECT sku_id, warehouse_id, DATE '2025-12-31' AS snapshot_date, greatest(opening_qty, 0) AS theoretical_stock
    FROM active_keys LEFT JOIN opening_stock USING (sku_id, warehouse_id)
    UNION ALL
    SELECT s.sku_id, s.warehouse_id, m.movement_date, greatest(0, theoretical_stock + received_qty - requested_qty)
    FROM stock s
    JOIN daily_movements m
      ON m.sku_id = s.sku_id AND m.warehouse_id = s.warehouse_id AND m.movement_date = s.snapshot_date + 1
)
SELECT * FROM stock WHERE year(snapshot_date) = 2026
