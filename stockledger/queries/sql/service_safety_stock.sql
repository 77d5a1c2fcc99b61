-- Safety stock from the variance of daily demand and of lead time.
-- uses: gap_fill, lead_times
SELECT *, 1.645 * sqrt(mean_lead_days * sd_demand ^ 2 + mean_demand ^ 2 * sd_lead_days ^ 2) AS safety_stock,
       mean_demand * mean_lead_days + safety_stock AS reorder_point
FROM (
    SELECT sku_id, warehouse_id, avg(requested_qty) AS mean_demand, stddev_samp(requested_qty) AS sd_demand
    FROM gap_fill GROUP BY ALL HAVING sum(requested_qty) > 0
)
JOIN (
    SELECT sku_id, warehouse_id, avg(lead_days) AS mean_lead_days, stddev_samp(lead_days) AS sd_lead_days
    FROM lead_times GROUP BY ALL HAVING count(*) >= 2
) USING (sku_id, warehouse_id)
