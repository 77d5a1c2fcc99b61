-- Stock, policy, transit, class and count side by side.
-- uses: attach_counts, in_transit, stock_policy
SELECT snapshot_date, sku_id, warehouse_id, theoretical_stock, safety_stock, reorder_point, in_transit_qty,
       avg_daily_demand, abc_curve AS curve, physical_stock, is_counted
FROM attach_counts
JOIN in_transit USING (sku_id, warehouse_id, snapshot_date)
JOIN stock_policy USING (sku_id, warehouse_id)
LEFT JOIN products USING (sku_id)
