-- The gap between weeks with demand, and the variation of their totals.
-- uses: demand_orders
WITH weeks AS (
    SELECT sku_id, warehouse_id, least((dayofyear(order_date) - 1) // 7, 51) AS week, sum(requested_qty) AS qty
    FROM demand_orders GROUP BY ALL
), shapes AS (
    SELECT sku_id, warehouse_id, count(*) AS active_weeks, var_pop(qty) / avg(qty) ^ 2 AS cv_squared,
           100 * count(*) * sum(qty * qty) < 149 * sum(qty) * sum(qty) AS is_even
    FROM weeks GROUP BY ALL
)
SELECT sku_id, warehouse_id, active_weeks, 52 / active_weeks AS mean_interval, cv_squared,
       if(mean_interval < 1.32, if(is_even, 'smooth', 'erratic'), if(is_even, 'intermittent', 'lumpy')) AS demand_class
FROM shapes
