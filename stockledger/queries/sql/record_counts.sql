-- The usable counts of active positions, numbered.
-- uses: daily_stock, usable_counts, count_type
SELECT row_number() OVER (ORDER BY sku_id, warehouse_id, snapshot_date) AS count_id, snapshot_date AS count_date,
       sku_id, warehouse_id, counted_qty, theoretical_stock AS theoretical_qty_at_count, t.count_type
FROM usable_counts JOIN daily_stock USING (sku_id, warehouse_id, snapshot_date) LEFT JOIN count_type t USING (sku_id)
