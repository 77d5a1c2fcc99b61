-- Each order's booked warehouse against its store's.
SELECT DISTINCT order_id, o.store_id, o.warehouse_id AS booked_warehouse_id, s.warehouse_id AS routed_warehouse_id,
       CASE WHEN s.store_id IS NULL THEN 'unknown_store' WHEN s.warehouse_id IS NULL THEN 'no_warehouse'
            WHEN s.warehouse_id = o.warehouse_id THEN 'same' ELSE 'moved' END AS route_status
FROM sales_orders o LEFT JOIN stores s ON s.store_id = o.store_id
