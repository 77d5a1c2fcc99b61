-- Each exported row's place in its table.
SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY event_date NULLS LAST, record_id) AS row_no
FROM (
    SELECT 'sales_orders' AS table_name, order_id AS record_id, order_date AS event_date FROM sales_orders
    UNION
    SELECT 'purchase_orders', po_id, received_date FROM purchase_orders
)
