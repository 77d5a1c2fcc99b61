-- Each order's starting row, then its distinct changes; a delete has no state.
SELECT po_id, changed_at, change_id,
       if(change_type = 'delete', NULL, struct_pack(
           supplier_id, sku_id, warehouse_id, order_date, promised_date, received_date, ordered_qty, received_qty
       )) AS state
FROM (SELECT * FROM po_changes UNION BY NAME SELECT * FROM purchase_orders)
