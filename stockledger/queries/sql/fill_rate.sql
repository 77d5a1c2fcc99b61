-- Filled and lost units per warehouse and month.
-- uses: allocate_orders
SELECT warehouse_id, date_trunc('month', order_date)::DATE AS month_start, count(*) AS n_orders,
       sum(a.requested_qty)::BIGINT AS requested_qty, sum(a.fulfilled_qty)::BIGINT AS fulfilled_qty,
       sum(a.requested_qty - a.fulfilled_qty)::BIGINT AS lost_qty,
       sum(a.fulfilled_qty) / sum(a.requested_qty) AS fill_rate,
       count(*) FILTER (a.fulfilled_qty < a.requested_qty) AS n_stockout_orders
FROM allocate_orders a
GROUP BY ALL
