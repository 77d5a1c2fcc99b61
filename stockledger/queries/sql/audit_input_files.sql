-- Where every file has all its columns, every null is a stored one.
WITH counted AS (
    SELECT 'suppliers' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM suppliers
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM products
    UNION ALL BY NAME
    SELECT 'warehouses' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM warehouses
    UNION ALL BY NAME
    SELECT 'stores' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM stores
    UNION ALL BY NAME
    SELECT 'carriers' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM carriers
    UNION ALL BY NAME
    SELECT 'opening_stock' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM opening_stock
    UNION ALL BY NAME
    SELECT 'purchase_orders' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM purchase_orders
    UNION ALL BY NAME
    SELECT 'sales_orders' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM sales_orders
    UNION ALL BY NAME
    SELECT 'count_observations' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM count_observations
    UNION ALL BY NAME
    SELECT 'delivery_events' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM delivery_events
)
SELECT table_name, column_name, n AS n_rows, n - n_values AS n_stored_nulls, 0::BIGINT AS n_rows_lacking,
       0::BIGINT AS n_files_lacking, NULL::VARCHAR AS first_file_lacking
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, n)) INTO NAME column_name VALUE n_values)
