-- The receipts that can be judged both on time and on quantity.
SELECT DISTINCT *, received_date <= promised_date AS on_time, received_qty >= ordered_qty AS in_full
FROM purchase_orders
WHERE supplier_id IS NOT NULL AND on_time IS NOT NULL AND ordered_qty > 0 AND received_qty >= 0
