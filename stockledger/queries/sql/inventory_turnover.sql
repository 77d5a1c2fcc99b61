-- Units fulfilled over mean stock.
-- uses: daily_outcomes
SELECT sku_id, warehouse_id, avg(theoretical_stock) AS mean_stock,
       arg_max(theoretical_stock, snapshot_date) AS closing_qty, sum(fulfilled)::BIGINT AS fulfilled_qty,
       fulfilled_qty / nullif(mean_stock, 0) AS turns, max(snapshot_date) FILTER (fulfilled > 0) AS last_issue_date,
       closing_qty > 0 AND coalesce(last_issue_date < DATE '2026-10-03', true) AS is_dead
FROM daily_outcomes
GROUP BY sku_id, warehouse_id
