-- The products, with empty text as null.
SELECT sku_id, nullif(sku_name, '') AS sku_name, nullif(category, '') AS category, supplier_id, unit_cost, weight_kg,
       nullif(abc_curve, '') AS abc_curve
FROM products
