-- The ten largest losses per warehouse and month.
-- uses: allocate_orders, unit_costs
SELECT warehouse_id, month_start, (row_number() OVER (peers ORDER BY lost_value DESC, sku_id))::INTEGER AS loss_rank,
       sku_id, lost_qty, lost_value, lost_value::DOUBLE / (sum(lost_value) OVER peers)::DOUBLE AS value_share
FROM (
    SELECT warehouse_id, date_trunc('month', order_date)::DATE AS month_start, sku_id,
           sum(requested_qty - fulfilled_qty)::BIGINT AS lost_qty,
           sum((requested_qty - fulfilled_qty) * cost)::DECIMAL(38, 2) AS lost_value
    FROM allocate_orders JOIN unit_costs USING (sku_id)
    GROUP BY ALL
)
WHERE lost_value > 0
WINDOW peers AS (PARTITION BY warehouse_id, month_start)
QUALIFY loss_rank <= 10
