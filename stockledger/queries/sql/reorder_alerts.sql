-- The first day of each run of low days, with the next purchase.
-- uses: inventory_snapshots, placed_orders
WITH alerts AS (
    SELECT sku_id, warehouse_id, snapshot_date AS alert_date, theoretical_stock + in_transit_qty AS inventory_position,
           reorder_point
    FROM inventory_snapshots
    WINDOW in_time AS (PARTITION BY sku_id, warehouse_id ORDER BY snapshot_date)
    QUALIFY inventory_position <= reorder_point AND lag(inventory_position > reorder_point, 1, true) OVER in_time
)
SELECT a.*, first(po_id ORDER BY order_date, po_id) AS next_po_id, min(order_date - alert_date) AS response_days
FROM alerts a
LEFT JOIN placed_orders p ON p.sku_id = a.sku_id AND p.warehouse_id = a.warehouse_id AND order_date >= alert_date
GROUP BY ALL
