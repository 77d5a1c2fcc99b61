-- Each distinct order with its verdict.
SELECT DISTINCT order_id, warehouse_id, order_date, requested_qty,
       CASE WHEN (requested_qty > 0) IS NOT TRUE THEN 'bad_quantity'
            WHEN sku_id NOT IN (SELECT sku_id FROM products) THEN 'unknown_sku'
            WHEN store_id IN (SELECT store_id FROM stores) THEN 'accepted' ELSE 'unknown_store' END AS intake_status,
       greatest(0, recorded_at::DATE - order_date) AS days_late
FROM sales_orders
