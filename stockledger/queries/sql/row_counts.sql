-- The rows of each input table.
SELECT 'suppliers' AS table_name, count(*) AS n_rows FROM suppliers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'warehouses', count(*) FROM warehouses
UNION ALL SELECT 'stores', count(*) FROM stores
UNION ALL SELECT 'carriers', count(*) FROM carriers
UNION ALL SELECT 'opening_stock', count(*) FROM opening_stock
UNION ALL SELECT 'purchase_orders', count(*) FROM purchase_orders
UNION ALL SELECT 'sales_orders', count(*) FROM sales_orders
UNION ALL SELECT 'count_observations', count(*) FROM count_observations
UNION ALL SELECT 'delivery_events', count(*) FROM delivery_events
