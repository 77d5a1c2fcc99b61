-- Each receipt against its promise and its ordered quantity.
SELECT DISTINCT po_id, supplier_id, received_date - promised_date AS delay_days, delay_days <= 0 AS on_time,
       if(ordered_qty > 0 AND received_qty >= 0, received_qty >= ordered_qty, NULL) AS in_full,
       if(in_full IS NULL, NULL, greatest(0, ordered_qty - received_qty)) AS short_qty,
       short_qty / ordered_qty AS shortage_pct
FROM purchase_orders
WHERE received_date IS NOT NULL
