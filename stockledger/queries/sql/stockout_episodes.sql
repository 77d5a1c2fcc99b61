-- Runs of consecutive days without stock.
-- uses: daily_outcomes
SELECT sku_id, warehouse_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date, count(*) AS n_days,
       sum(lost)::BIGINT AS lost_qty, sum(n_short)::BIGINT AS n_short_orders, end_date = DATE '2026-12-31' AS is_open
FROM (
    SELECT *, dayofyear(snapshot_date) - row_number() OVER (PARTITION BY sku_id, warehouse_id ORDER BY snapshot_date)
                  AS run
    FROM daily_outcomes WHERE theoretical_stock = 0
)
GROUP BY sku_id, warehouse_id, run
