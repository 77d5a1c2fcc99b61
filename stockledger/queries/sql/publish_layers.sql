-- The monthly stock roll-forward.
-- uses: daily_outcomes, daily_movements
WITH months AS (
    SELECT sku_id, warehouse_id, date_trunc('month', snapshot_date)::DATE AS month_start,
           sum(received_qty)::BIGINT AS received_qty, sum(fulfilled)::BIGINT AS fulfilled_qty,
           sum(lost)::BIGINT AS lost_qty, arg_max(theoretical_stock, snapshot_date) AS closing_qty
    FROM daily_outcomes
    JOIN (SELECT *, movement_date AS snapshot_date FROM daily_movements) USING (sku_id, warehouse_id, snapshot_date)
    GROUP BY ALL
)
SELECT sku_id, warehouse_id, month_start,
       coalesce(lag(closing_qty) OVER in_time, greatest(o.opening_qty, 0)) AS opening_qty,
       received_qty, fulfilled_qty, lost_qty, closing_qty
FROM months LEFT JOIN opening_stock o USING (sku_id, warehouse_id)
WINDOW in_time AS (PARTITION BY sku_id, warehouse_id ORDER BY month_start)
