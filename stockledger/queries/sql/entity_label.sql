-- SKU codes and site labels.
SELECT 'sku' AS kind, sku_id AS entity_id,
       upper(left(nullif(trim(category, ' '), ''), 3)) || '-' || upper(left(word, 1)) || lower(substr(word, 2))
           || printf('-%04d', sku_id) AS label
FROM (SELECT *, nullif(split_part(trim(sku_name, ' '), ' ', 1), '') AS word FROM products)
UNION ALL
SELECT 'warehouse', warehouse_id, 'CD ' || nullif(trim(warehouse_name, ' '), '') FROM warehouses
UNION ALL
SELECT 'store', store_id, 'Loja ' || nullif(trim(store_name, ' '), '') FROM stores
