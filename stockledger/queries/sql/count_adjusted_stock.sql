-- Stock stepped through one day at a time, reset by each count.
-- uses: active_keys, daily_movements, usable_counts
WITH RECURSIVE days AS MATERIALIZED (
    SELECT sku_id, warehouse_id, snapshot_date, received_qty - requested_qty AS net, counted_qty
    FROM (SELECT *, movement_date AS snapshot_date FROM daily_movements)
    LEFT JOIN usable_counts USING (sku_id, warehouse_id, snapshot_date)
), stock AS (
    SELECT sku_id, warehouse_id, DATE '2025-12-31' AS snapshot_date, greatest(opening_qty, 0) AS adjusted_stock,
           NULL::BIGINT AS adjustment_qty
    FROM active_keys LEFT JOIN opening_stock USING (sku_id, warehouse_id)
    UNION ALL
    SELECT s.sku_id, s.warehouse_id, d.snapshot_date, coalesce(counted_qty, greatest(0, adjusted_stock + net)),
           counted_qty - greatest(0, adjusted_stock + net)
    FROM stock s
    JOIN days d ON d.sku_id = s.sku_id AND d.warehouse_id = s.warehouse_id AND d.snapshot_date = s.snapshot_date + 1
)
SELECT * FROM stock WHERE year(snapshot_date) = 2026
