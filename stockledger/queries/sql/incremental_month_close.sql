-- The month ends of one run over the whole year, from the month in which each position enters.
-- uses: publish_layers, calendar
WITH entries AS (
    SELECT sku_id, warehouse_id, date_trunc('month', min(day)) AS entered
    FROM (
        SELECT sku_id, warehouse_id, DATE '2026-01-01' AS day FROM opening_stock
        UNION ALL SELECT sku_id, warehouse_id, day FROM daily_receipts
        UNION ALL SELECT sku_id, warehouse_id, day FROM daily_demand
    )
    GROUP BY ALL
)
SELECT sku_id, warehouse_id, month_start, coalesce(m.closing_qty, greatest(o.opening_qty, 0)) AS closing_qty,
       coalesce(sum(fulfilled_qty) OVER in_time, 0)::BIGINT AS fulfilled_to_date,
       coalesce(sum(lost_qty) OVER in_time, 0)::BIGINT AS lost_to_date
FROM entries
JOIN (SELECT day AS month_start FROM calendar WHERE dayofmonth(day) = 1) ON month_start >= entered
LEFT JOIN publish_layers m USING (sku_id, warehouse_id, month_start)
LEFT JOIN opening_stock o USING (sku_id, warehouse_id)
WINDOW in_time AS (PARTITION BY sku_id, warehouse_id ORDER BY month_start)
