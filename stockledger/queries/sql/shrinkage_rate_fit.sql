-- Least squares through the origin, per warehouse and category.
-- uses: count_losses
SELECT warehouse_id, category, count(*) AS n_counts, daily_rate,
       if(count(*) > 1, avg(abs(missing - daily_rate * exposure)), NULL) AS mean_abs_error
FROM (
    SELECT *, sum(exposure::HUGEINT * missing) OVER peers / sum(exposure::HUGEINT * exposure) OVER peers AS daily_rate
    FROM count_losses LEFT JOIN products USING (sku_id)
    WHERE exposure <> 0
    WINDOW peers AS (PARTITION BY warehouse_id, category)
)
GROUP BY warehouse_id, category, daily_rate
