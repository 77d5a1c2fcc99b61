-- Products ranked by the value of their demand.
-- uses: demand_orders, unit_costs
SELECT sku_id, requested_qty, demand_value, value_rank,
       CASE WHEN 100 * value_rank <= 20 * n THEN 'A' WHEN 100 * value_rank <= 50 * n THEN 'B' ELSE 'C' END AS new_curve,
       abc_curve AS current_curve
FROM (
    SELECT *, row_number() OVER (ORDER BY demand_value DESC, sku_id) AS value_rank, count(*) OVER () AS n
    FROM (
        SELECT sku_id, coalesce(sum(o.requested_qty), 0)::BIGINT AS requested_qty,
               coalesce(sum(o.requested_qty * cost), 0)::DECIMAL(38, 2) AS demand_value
        FROM unit_costs LEFT JOIN demand_orders o USING (sku_id)
        GROUP BY ALL
    )
)
JOIN products USING (sku_id)
