-- Daily stock with the units that the day's orders got and lost.
-- uses: daily_stock, allocate_orders
SELECT s.*, coalesce(sum(a.fulfilled_qty), 0) AS fulfilled, coalesce(sum(requested_qty - a.fulfilled_qty), 0) AS lost,
       count(*) FILTER (a.fulfilled_qty < requested_qty) AS n_short
FROM daily_stock s
LEFT JOIN allocate_orders a ON a.sku_id = s.sku_id AND a.warehouse_id = s.warehouse_id AND order_date = snapshot_date
GROUP BY ALL
