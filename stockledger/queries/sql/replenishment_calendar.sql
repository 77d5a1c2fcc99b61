-- Twelve evenly spaced orders per product.
-- uses: attach_supplier
SELECT sku_id, slot::INTEGER AS slot, supplier_id,
       if(lead IS NULL, NULL, DATE '2026-01-01' + (slot * greatest(0, 359 - lead) // 11)::INTEGER) AS order_date,
       order_date + lead AS promised_date
FROM (
    SELECT *, unnest(range(12)) AS slot,
           if(promised_lead_time_days BETWEEN 0 AND 3650, promised_lead_time_days, NULL)::INTEGER AS lead
    FROM attach_supplier
)
