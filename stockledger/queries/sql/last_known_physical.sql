-- The latest count on or before each day.
-- uses: daily_spine, usable_counts
SELECT s.*, c.snapshot_date AS last_count_date, counted_qty AS last_counted_qty,
       s.snapshot_date - c.snapshot_date AS age_days
FROM daily_spine s
ASOF LEFT JOIN usable_counts c
  ON s.sku_id = c.sku_id AND s.warehouse_id = c.warehouse_id AND s.snapshot_date >= c.snapshot_date
