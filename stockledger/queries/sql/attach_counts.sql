-- Daily stock with the day's count.
-- uses: daily_stock, usable_counts
SELECT daily_stock.*, counted_qty AS physical_stock, counted_qty IS NOT NULL AS is_counted
FROM daily_stock LEFT JOIN usable_counts USING (sku_id, warehouse_id, snapshot_date)
