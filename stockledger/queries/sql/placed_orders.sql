-- The purchase orders for a positive quantity.
SELECT DISTINCT * FROM purchase_orders WHERE ordered_qty > 0
