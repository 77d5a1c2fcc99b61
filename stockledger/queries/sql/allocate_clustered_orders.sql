-- How the orders are stored does not change what they get.
-- uses: allocate_orders
SELECT * FROM allocate_orders
