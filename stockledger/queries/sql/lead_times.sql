-- The days from order to receipt, where known and not negative.
SELECT DISTINCT *, received_date - order_date AS lead_days FROM purchase_orders WHERE received_date >= order_date
