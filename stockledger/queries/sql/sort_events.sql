-- The distinct sales orders in serving order.
SELECT DISTINCT * FROM sales_orders ORDER BY order_date, order_id
