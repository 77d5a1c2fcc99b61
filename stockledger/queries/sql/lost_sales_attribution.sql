-- Short orders with the purchases overdue on their day.
-- uses: allocate_orders, placed_orders
SELECT order_id, requested_qty - fulfilled_qty AS lost_qty, count(p.po_id) AS n_overdue,
       coalesce(sum(ordered_qty), 0)::BIGINT AS overdue_qty,
       first(p.po_id ORDER BY promised_date DESC, p.po_id) AS po_id,
       first(p.supplier_id ORDER BY promised_date DESC, p.po_id) AS supplier_id
FROM allocate_orders a
LEFT JOIN placed_orders p
  ON p.sku_id = a.sku_id AND p.warehouse_id = a.warehouse_id AND p.order_date <= a.order_date
 AND promised_date <= a.order_date AND coalesce(received_date, DATE 'infinity') > a.order_date
WHERE fulfilled_qty < requested_qty
GROUP BY 1, 2
