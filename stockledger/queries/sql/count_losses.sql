-- Each count's missing units, and its book stock times the days since the previous count.
-- uses: record_counts
SELECT *, theoretical_qty_at_count - counted_qty AS missing,
       theoretical_qty_at_count * (count_date - lag(count_date, 1, DATE '2025-12-31') OVER in_time) AS exposure
FROM record_counts
WINDOW in_time AS (PARTITION BY sku_id, warehouse_id ORDER BY count_date)
