-- Five days of safety stock, and a reorder point half as high again.
-- uses: attach_demand
SELECT sku_id, warehouse_id, mean_order_qty, floor(daily * 100 + 0.5) / 100 AS avg_daily_demand,
       trunc(daily * 5)::BIGINT AS safety_stock, safety_stock * 3 // 2 AS reorder_point
FROM (SELECT *, greatest(mean_order_qty / 30, 0.5) AS daily FROM attach_demand)
