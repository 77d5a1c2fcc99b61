-- The sales orders that draw on stock.
SELECT DISTINCT * FROM sales_orders WHERE year(order_date) = 2026 AND requested_qty > 0
