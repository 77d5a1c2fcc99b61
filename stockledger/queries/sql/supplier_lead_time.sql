-- Lead times per listed supplier.
-- uses: lead_times
SELECT supplier_id, promised_lead_time_days, count(po_id) AS n_received, min(lead_days) AS min_lead_days,
       avg(lead_days) AS mean_lead_days, max(lead_days) AS max_lead_days
FROM suppliers LEFT JOIN lead_times USING (supplier_id)
GROUP BY ALL
