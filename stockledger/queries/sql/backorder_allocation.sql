-- With back-orders, the n-th unit requested is the n-th unit supplied.
-- uses: demand_orders, lots
WITH queue AS (
    SELECT *, sum(requested_qty) OVER (PARTITION BY sku_id, warehouse_id ORDER BY order_date, order_id) - requested_qty
                  AS ahead
    FROM demand_orders
)
SELECT order_id, requested_qty,
       least(requested_qty, greatest(0, sum(qty) FILTER (lot_date <= order_date) - ahead))::BIGINT AS immediate_qty,
       least(requested_qty, greatest(0, sum(qty) - ahead))::BIGINT AS filled_qty,
       min(greatest(lot_date, order_date)) FILTER (supplied >= ahead + requested_qty) AS completed_date,
       completed_date - order_date AS wait_days
FROM queue LEFT JOIN lots USING (sku_id, warehouse_id)
GROUP BY order_id, requested_qty, order_date, ahead
