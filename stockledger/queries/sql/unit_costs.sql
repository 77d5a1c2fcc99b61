-- Each product's cost in cents, taken half up from the decimal that the double stands for.
SELECT sku_id, CAST(CAST(unit_cost AS VARCHAR) AS DECIMAL(18, 2)) AS cost FROM products
