-- The open orders of the merged table, per position.
-- uses: merge_po_changes
SELECT sku_id, warehouse_id, count(*) AS n_open, sum(ordered_qty)::BIGINT AS open_qty,
       min(promised_date) AS next_promised_date
FROM merge_po_changes
WHERE sku_id IS NOT NULL AND warehouse_id IS NOT NULL AND ordered_qty > 0 AND received_date IS NULL
GROUP BY ALL
