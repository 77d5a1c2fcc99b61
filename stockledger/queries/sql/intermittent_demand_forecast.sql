-- Sizes and gaps smoothed one demand day at a time.
-- uses: daily_demand
SELECT sku_id, warehouse_id, len(sizes) AS n_demand_days,
       list_reduce(sizes, lambda level, value: 0.9 * level + 0.1 * value) AS smoothed_size,
       list_reduce(gaps, lambda level, value: 0.9 * level + 0.1 * value) AS smoothed_interval,
       smoothed_size / smoothed_interval AS daily_forecast
FROM (
    SELECT sku_id, warehouse_id, list(requested_qty::DOUBLE ORDER BY day) AS sizes,
           list(gap::DOUBLE ORDER BY day) AS gaps
    FROM (
        SELECT *, day - lag(day, 1, DATE '2025-12-31') OVER (PARTITION BY sku_id, warehouse_id ORDER BY day) AS gap
        FROM daily_demand
    )
    GROUP BY ALL
)
