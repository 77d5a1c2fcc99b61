-- Counts more than five median absolute deviations from their position's median variance.
-- uses: record_counts
WITH variances AS (
    SELECT sku_id, warehouse_id, count_date, counted_qty, counted_qty - theoretical_qty_at_count AS variance_qty
    FROM record_counts
), centres AS (
    SELECT sku_id, warehouse_id, median(variance_qty) AS median_variance
    FROM variances GROUP BY ALL HAVING count(*) >= 8
), spreads AS (
    SELECT sku_id, warehouse_id, median_variance, median(abs(variance_qty - median_variance)) AS mad
    FROM variances JOIN centres USING (sku_id, warehouse_id) GROUP BY ALL
)
SELECT * FROM variances JOIN spreads USING (sku_id, warehouse_id)
WHERE abs(variance_qty - median_variance) > 5 * greatest(mad, 1)
