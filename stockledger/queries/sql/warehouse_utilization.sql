-- Daily stock against capacity.
-- uses: daily_stock, calendar
WITH totals AS (
    SELECT warehouse_id, snapshot_date, if(capacity_units > 0, capacity_units, NULL) AS capacity,
           coalesce(sum(theoretical_stock), 0)::BIGINT AS stock_qty,
           count(*) FILTER (theoretical_stock > 0) AS n_stocked_skus
    FROM (SELECT *, unnest((SELECT list(day) FROM calendar)) AS snapshot_date FROM warehouses)
    LEFT JOIN daily_stock USING (warehouse_id, snapshot_date)
    GROUP BY ALL
), spells AS (
    SELECT *, count(*) FILTER (stock_qty <= capacity) OVER (PARTITION BY warehouse_id ORDER BY snapshot_date) AS spell
    FROM totals
)
SELECT warehouse_id, snapshot_date, stock_qty, n_stocked_skus, stock_qty / capacity AS utilization,
       (sum((stock_qty > capacity)::INTEGER) OVER (PARTITION BY warehouse_id, spell ORDER BY snapshot_date))::BIGINT
           AS days_over_capacity
FROM spells
