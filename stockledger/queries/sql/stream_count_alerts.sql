-- The scheduled counts too far from what was expected.
-- uses: expected_count
SELECT DISTINCT sku_id, warehouse_id, count_date, counted_qty, theoretical_stock, expected_qty,
       counted_qty - expected_qty AS difference_qty
FROM count_observations JOIN expected_count USING (sku_id, warehouse_id, count_date)
WHERE counted_qty >= 0 AND 100 * abs(difference_qty) > 3 * theoretical_stock + 300
