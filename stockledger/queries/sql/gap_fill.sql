-- Daily demand with zeros on quiet days.
-- uses: daily_movements
SELECT sku_id, warehouse_id, movement_date AS snapshot_date, n_orders, requested_qty FROM daily_movements
