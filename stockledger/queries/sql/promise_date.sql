-- Agreed dates against the main supplier's standard lead time.
-- uses: attach_supplier
SELECT DISTINCT po_id, p.supplier_id AS main_supplier_id, reliability_score, promised_lead_time_days,
       order_date + if(promised_lead_time_days BETWEEN 0 AND 3650, promised_lead_time_days, NULL)::INTEGER
           AS standard_promised_date,
       promised_date - standard_promised_date AS extra_days
FROM purchase_orders LEFT JOIN attach_supplier p USING (sku_id)
