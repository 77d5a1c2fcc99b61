-- Due days against counted days.
-- uses: count_schedule, usable_counts
SELECT warehouse_id, date_trunc('month', snapshot_date)::DATE AS month_start, s.count_type,
       count(*) FILTER (is_due) AS n_due, count(counted_qty) FILTER (is_due) AS n_done, n_due - n_done AS n_missed,
       count(counted_qty) FILTER (NOT is_due) AS n_extra, n_done / nullif(n_due, 0) AS compliance_rate
FROM count_schedule s LEFT JOIN usable_counts USING (sku_id, warehouse_id, snapshot_date)
GROUP BY 1, 2, 3
