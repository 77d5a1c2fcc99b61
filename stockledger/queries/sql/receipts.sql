-- The purchase orders that add to stock.
SELECT DISTINCT * FROM purchase_orders WHERE year(received_date) = 2026 AND received_qty > 0
