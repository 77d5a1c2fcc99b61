-- An order enters transit when placed and leaves it, whole, when received.
-- uses: placed_orders
SELECT sku_id, warehouse_id, order_date AS day, ordered_qty AS transit_delta FROM placed_orders
UNION ALL
SELECT sku_id, warehouse_id, received_date, -ordered_qty FROM placed_orders WHERE received_date IS NOT NULL
