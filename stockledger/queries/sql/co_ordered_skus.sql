-- The pairs of SKUs in at least five common baskets.
-- uses: basket_items
WITH items AS (SELECT *, count(*) OVER (PARTITION BY sku_id) AS n FROM basket_items)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS n_together, a.n AS n_a, b.n AS n_b,
       count(*) / (a.n + b.n - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT (store_id, order_date)) FROM items) / (a.n * b.n) AS lift
FROM items a JOIN items b USING (store_id, order_date)
WHERE a.sku_id < b.sku_id
GROUP BY a.sku_id, b.sku_id, a.n, b.n
HAVING count(*) >= 5
