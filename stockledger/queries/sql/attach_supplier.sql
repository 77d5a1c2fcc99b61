-- Products with their supplier's terms.
SELECT products.*, reliability_score, promised_lead_time_days FROM products LEFT JOIN suppliers USING (supplier_id)
