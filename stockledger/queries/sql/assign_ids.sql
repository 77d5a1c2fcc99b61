-- Gap-free ids by SKU, date and old id.
SELECT table_name, old_id, row_number() OVER (PARTITION BY table_name ORDER BY sku_id, order_date, old_id) AS new_id,
       sku_id, order_date
FROM (
    SELECT 'sales_orders' AS table_name, order_id AS old_id, sku_id, order_date FROM sales_orders
    UNION
    SELECT 'purchase_orders', po_id, sku_id, order_date FROM purchase_orders
)
