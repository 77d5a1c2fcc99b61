-- All that enters stock, with the units supplied up to and including each lot.
-- uses: receipts
SELECT *, sum(qty) OVER (PARTITION BY sku_id, warehouse_id ORDER BY lot_date, po_id NULLS FIRST) AS supplied
FROM (
    SELECT sku_id, warehouse_id, po_id, supplier_id, received_date AS lot_date, received_qty AS qty FROM receipts
    UNION ALL
    SELECT sku_id, warehouse_id, NULL, NULL, DATE '2026-01-01', opening_qty FROM opening_stock WHERE opening_qty > 0
)
