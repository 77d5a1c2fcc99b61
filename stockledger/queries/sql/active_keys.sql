-- The positions on any purchase or sales row.
SELECT sku_id, warehouse_id FROM purchase_orders
UNION
SELECT sku_id, warehouse_id FROM sales_orders
