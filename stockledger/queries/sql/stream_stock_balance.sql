-- The year's totals of each position that moved.
-- uses: daily_outcomes, daily_movements
SELECT sku_id, warehouse_id, arg_max(theoretical_stock, snapshot_date) AS stock_qty,
       sum(received_qty)::BIGINT AS received_qty, sum(fulfilled)::BIGINT AS fulfilled_qty,
       sum(lost)::BIGINT AS lost_qty, max(snapshot_date) FILTER (n_receipts + n_orders > 0) AS last_event_date
FROM daily_outcomes
JOIN (SELECT *, movement_date AS snapshot_date FROM daily_movements) USING (sku_id, warehouse_id, snapshot_date)
GROUP BY ALL
HAVING last_event_date IS NOT NULL
