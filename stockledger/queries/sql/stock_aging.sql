-- What is left of each lot after the orders took their units.
-- uses: lots, fifo_lot_trace, demand_orders
SELECT sku_id, warehouse_id, sum(qty)::BIGINT AS closing_qty,
       sum(if(age <= 30, qty, 0))::BIGINT AS qty_0_30, sum(if(age BETWEEN 31 AND 90, qty, 0))::BIGINT AS qty_31_90,
       sum(if(age BETWEEN 91 AND 180, qty, 0))::BIGINT AS qty_91_180,
       sum(if(age > 180, qty, 0))::BIGINT AS qty_over_180, sum(qty * age) / sum(qty) AS mean_age_days
FROM (
    SELECT sku_id, warehouse_id, DATE '2026-12-31' - lot_date AS age, qty FROM lots
    UNION ALL
    SELECT sku_id, warehouse_id, DATE '2026-12-31' - lot_date, -taken_qty
    FROM fifo_lot_trace JOIN demand_orders USING (order_id)
)
SEMI JOIN active_keys USING (sku_id, warehouse_id)
GROUP BY ALL
HAVING sum(qty) > 0
