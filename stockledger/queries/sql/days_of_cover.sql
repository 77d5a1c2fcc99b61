-- Stock over the mean demand of the last 28 days.
-- uses: daily_stock, in_transit, gap_fill
SELECT sku_id, warehouse_id, snapshot_date, theoretical_stock, (sum(requested_qty) OVER recent)::BIGINT AS recent_qty,
       theoretical_stock * count(*) OVER recent / nullif(recent_qty, 0) AS cover_days,
       (theoretical_stock + in_transit_qty) * count(*) OVER recent / nullif(recent_qty, 0) AS cover_with_transit_days
FROM daily_stock
JOIN in_transit USING (sku_id, warehouse_id, snapshot_date)
JOIN gap_fill USING (sku_id, warehouse_id, snapshot_date)
WINDOW recent AS (PARTITION BY sku_id, warehouse_id ORDER BY snapshot_date ROWS 27 PRECEDING)
