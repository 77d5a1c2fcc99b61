-- A gap of more than 30 minutes starts a new session.
WITH orders AS (
    SELECT *, recorded_at - lag(recorded_at) OVER (PARTITION BY store_id, warehouse_id ORDER BY recorded_at) AS gap
    FROM (SELECT DISTINCT * FROM sales_orders WHERE store_id IS NOT NULL AND requested_qty > 0)
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY store_id, warehouse_id ORDER BY recorded_at)
                  AS session_no
    FROM orders
)
SELECT store_id, warehouse_id, min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at,
       count(*) AS n_orders, count(DISTINCT sku_id) AS n_skus, sum(requested_qty)::BIGINT AS requested_qty
FROM numbered
GROUP BY store_id, warehouse_id, session_no
