-- The purchase orders with dates as text.
SELECT * REPLACE (
    order_date::VARCHAR AS order_date, promised_date::VARCHAR AS promised_date, received_date::VARCHAR AS received_date
)
FROM purchase_orders
