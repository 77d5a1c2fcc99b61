-- The due days of each position, and the days since the previous one.
-- uses: daily_spine, count_type
SELECT *, snapshot_date - coalesce(max(snapshot_date) FILTER (is_due) OVER earlier, DATE '2025-12-31')
              AS days_since_count
FROM (
    SELECT sku_id, warehouse_id, snapshot_date, t.count_type,
           CASE abc_curve WHEN 'A' THEN true WHEN 'B' THEN isodow(snapshot_date) = 1
                          WHEN 'C' THEN day(snapshot_date) = 1 ELSE false END AS is_due
    FROM daily_spine LEFT JOIN count_type t USING (sku_id)
)
WINDOW earlier AS (
    PARTITION BY sku_id, warehouse_id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
