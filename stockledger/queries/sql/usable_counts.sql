-- The shelf counts of the period that found zero or more units.
SELECT DISTINCT sku_id, warehouse_id, count_date AS snapshot_date, counted_qty
FROM count_observations
WHERE year(count_date) = 2026 AND counted_qty >= 0
