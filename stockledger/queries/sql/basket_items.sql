-- Each SKU that a store ordered on a day.
-- uses: demand_orders
SELECT DISTINCT store_id, order_date, sku_id FROM demand_orders WHERE store_id IS NOT NULL
