-- Book stock less linear shrinkage, on each due day.
-- uses: count_schedule, daily_stock
SELECT sku_id, warehouse_id, snapshot_date AS count_date, theoretical_stock, days_since_count,
       greatest(0, trunc(theoretical_stock - theoretical_stock * 0.003::DOUBLE * days_since_count))::BIGINT
           AS expected_qty
FROM count_schedule JOIN daily_stock USING (sku_id, warehouse_id, snapshot_date)
WHERE is_due
