-- The orders that got any stock.
-- uses: allocate_orders
SELECT * FROM allocate_orders WHERE fulfilled_qty > 0
