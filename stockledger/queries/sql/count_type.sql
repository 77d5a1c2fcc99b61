-- How often each product is counted.
SELECT sku_id, abc_curve,
       CASE abc_curve WHEN 'A' THEN 'daily' WHEN 'B' THEN 'weekly' WHEN 'C' THEN 'monthly' END AS count_type
FROM products
