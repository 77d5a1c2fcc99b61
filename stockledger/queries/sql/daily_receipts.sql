-- Receipts per position and day.
-- uses: receipts
SELECT sku_id, warehouse_id, received_date AS day, count(*) AS n_receipts, sum(received_qty)::BIGINT AS received_qty
FROM receipts
GROUP BY ALL
