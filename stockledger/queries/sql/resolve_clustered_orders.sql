-- How the orders and reports are stored does not change their outcome.
-- uses: resolve_orders
SELECT * FROM resolve_orders
