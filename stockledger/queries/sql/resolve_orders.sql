-- Every distinct order with its outcome.
-- uses: allocate_orders, latest_reports
SELECT DISTINCT order_id, o.sku_id, store_id, o.warehouse_id, o.order_date, o.requested_qty,
       coalesce(a.fulfilled_qty, 0) AS fulfilled_qty, promised_delivery_date,
       if(a.fulfilled_qty > 0, r.actual_delivery_date, NULL) AS actual_delivery_date
FROM sales_orders o LEFT JOIN allocate_orders a USING (order_id) LEFT JOIN latest_reports r USING (order_id)
