-- Month-end stock and transit at cost, with subtotals.
-- uses: daily_stock, in_transit, unit_costs
SELECT snapshot_date AS month_end,
       CASE grouping(warehouse_id, category) WHEN 0 THEN 'category' WHEN 1 THEN 'warehouse' ELSE 'total' END
           AS row_level,
       warehouse_id, category, sum(theoretical_stock)::BIGINT AS stock_qty,
       coalesce(sum(theoretical_stock * cost), 0)::DECIMAL(38, 2) AS stock_value,
       coalesce(sum(in_transit_qty * cost), 0)::DECIMAL(38, 2) AS transit_value,
       coalesce(sum(theoretical_stock) FILTER (cost IS NULL), 0)::BIGINT AS unpriced_qty
FROM daily_stock
JOIN in_transit USING (sku_id, warehouse_id, snapshot_date)
LEFT JOIN products USING (sku_id)
LEFT JOIN unit_costs USING (sku_id)
WHERE snapshot_date = last_day(snapshot_date)
GROUP BY snapshot_date, ROLLUP (warehouse_id, category)
