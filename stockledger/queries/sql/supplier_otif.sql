-- Delivery rates per listed supplier.
-- uses: judged_receipts
SELECT supplier_id, reliability_score, count(po_id) AS n_received, avg(on_time::INTEGER) AS on_time_rate,
       avg(in_full::INTEGER) AS in_full_rate, avg((on_time AND in_full)::INTEGER) AS otif_rate
FROM suppliers LEFT JOIN judged_receipts USING (supplier_id)
GROUP BY ALL
