-- The overlap of the units each order took with the units of each lot.
-- uses: allocate_orders, demand_orders, lots
WITH issues AS (
    SELECT *, sum(fulfilled_qty) OVER (PARTITION BY sku_id, warehouse_id ORDER BY order_date, order_id) AS issued
    FROM allocate_orders
)
SELECT order_id, po_id, supplier_id, store_id, lot_date,
       (least(issued, supplied) - greatest(issued - fulfilled_qty, supplied - qty))::BIGINT AS taken_qty
FROM issues JOIN lots USING (sku_id, warehouse_id) JOIN demand_orders USING (order_id)
WHERE taken_qty > 0
