-- The orders open at each month end.
-- uses: placed_orders, calendar
SELECT day AS as_of_date, supplier_id, count(*) AS n_open, sum(ordered_qty)::BIGINT AS open_qty,
       count(*) FILTER (day - promised_date BETWEEN 1 AND 7) AS n_overdue_1_7,
       count(*) FILTER (day - promised_date BETWEEN 8 AND 30) AS n_overdue_8_30,
       count(*) FILTER (day - promised_date > 30) AS n_overdue_over_30, min(order_date) AS oldest_order_date
FROM placed_orders JOIN calendar ON order_date <= day AND (received_date IS NULL OR received_date > day)
WHERE day = last_day(day)
GROUP BY day, supplier_id
