-- The allocation without the late orders, against the one with them.
-- uses: allocate_orders, demand_orders, lots
WITH moves AS (
    SELECT sku_id, warehouse_id, lot_date AS day, NULL AS order_id, sum(qty) AS change FROM lots GROUP BY ALL
    UNION ALL
    SELECT sku_id, warehouse_id, order_date, order_id, -requested_qty
    FROM demand_orders WHERE recorded_at::DATE - order_date <= 2
), balances AS (
    SELECT *, sum(change) OVER (PARTITION BY sku_id, warehouse_id ORDER BY day, order_id NULLS FIRST) AS balance
    FROM moves
), first_run AS (
    SELECT order_id, (least(0, balance - least(0, min(balance) OVER earlier)) - change)::BIGINT AS fulfilled_before
    FROM balances
    WINDOW earlier AS (
        PARTITION BY sku_id, warehouse_id ORDER BY day, order_id NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT order_id, sku_id, warehouse_id, order_date, fulfilled_before IS NULL AS is_late, fulfilled_before,
       fulfilled_qty AS fulfilled_after
FROM allocate_orders LEFT JOIN first_run USING (order_id)
WHERE fulfilled_before IS DISTINCT FROM fulfilled_qty
