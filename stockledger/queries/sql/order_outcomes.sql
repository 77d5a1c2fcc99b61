-- Each order's first failure, counted per store region and month.
-- uses: resolve_orders
SELECT region AS store_region, date_trunc('month', order_date)::DATE AS month_start, count(*) AS n_orders,
       count(*) FILTER (fulfilled_qty = 0) AS n_unserved, count(*) FILTER (fulfilled_qty > 0 AND NOT whole) AS n_short,
       count(*) FILTER (whole AND delay IS NULL) AS n_unconfirmed, count(*) FILTER (whole AND delay > 0) AS n_late,
       count(*) FILTER (whole AND delay <= 0) AS n_perfect, n_perfect / n_orders AS perfect_rate
FROM (
    SELECT *, fulfilled_qty = requested_qty AS whole, actual_delivery_date - promised_delivery_date AS delay
    FROM resolve_orders WHERE year(order_date) = 2026 AND requested_qty > 0
)
LEFT JOIN stores USING (store_id)
GROUP BY 1, 2
