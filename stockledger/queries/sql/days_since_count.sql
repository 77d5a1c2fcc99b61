-- The days since each position's previous scheduled count.
-- uses: count_schedule
SELECT sku_id, warehouse_id, snapshot_date, s.days_since_count FROM count_schedule s
