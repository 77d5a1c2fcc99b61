-- Four more weeks of the ledger, stepped through one day at a time.
-- uses: daily_stock, gap_fill, placed_orders
WITH RECURSIVE arrivals AS (
    SELECT sku_id, warehouse_id, promised_date AS day, sum(ordered_qty)::BIGINT AS qty
    FROM placed_orders
    WHERE year(order_date) <= 2026 AND (received_date IS NULL OR year(received_date) > 2026)
    GROUP BY ALL
), plan AS MATERIALIZED (
    SELECT sku_id, warehouse_id, day, coalesce(qty, 0) AS arriving, requested_qty
    FROM (SELECT *, snapshot_date + 28 AS day FROM gap_fill) LEFT JOIN arrivals USING (sku_id, warehouse_id, day)
    WHERE year(day) = 2027
), projection (sku_id, warehouse_id, day, stock, arrived, short) AS (
    SELECT *, 0::BIGINT, 0::BIGINT FROM daily_stock WHERE snapshot_date = DATE '2026-12-31'
    UNION ALL
    SELECT p.sku_id, p.warehouse_id, p.day, greatest(0, stock + arriving - requested_qty), arriving,
           greatest(0, requested_qty - stock - arriving)
    FROM projection s JOIN plan p ON p.sku_id = s.sku_id AND p.warehouse_id = s.warehouse_id AND p.day = s.day + 1
)
SELECT sku_id, warehouse_id, arg_min(stock, day) AS closing_qty, sum(arrived)::BIGINT AS arriving_qty,
       arg_max(stock, day) AS projected_qty, sum(short)::BIGINT AS shortfall_qty,
       min(day) FILTER (short > 0) AS first_short_date
FROM projection
GROUP BY ALL
