-- The distinct sales orders of the period.
SELECT DISTINCT * FROM sales_orders WHERE year(order_date) = 2026
