-- The ledger stepped through twice: with the purchase orders as first extracted, and as finally merged.
-- uses: merge_po_changes, daily_demand, calendar
WITH RECURSIVE purchases AS (
    SELECT DISTINCT false AS is_final, * FROM purchase_orders
    UNION ALL
    SELECT true, * FROM merge_po_changes WHERE sku_id IS NOT NULL AND warehouse_id IS NOT NULL AND order_date IS NOT NULL
), positions AS (
    SELECT is_final, sku_id, warehouse_id FROM purchases
    UNION
    SELECT unnest([false, true]), sku_id, warehouse_id FROM sales_orders
), days AS MATERIALIZED (
    SELECT is_final, sku_id, warehouse_id, day,
           coalesce(sum(received_qty) FILTER (received_date = day AND received_qty > 0), 0)
               - coalesce(any_value(requested_qty), 0) AS net,
           greatest(0, sum(ordered_qty * ((order_date <= day)::INTEGER - coalesce(received_date <= day, false)::INTEGER))
               FILTER (ordered_qty > 0))::BIGINT AS transit
    FROM positions CROSS JOIN calendar
    LEFT JOIN daily_demand USING (sku_id, warehouse_id, day)
    LEFT JOIN purchases USING (is_final, sku_id, warehouse_id)
    GROUP BY is_final, sku_id, warehouse_id, day
), ledger AS (
    SELECT is_final, sku_id, warehouse_id, DATE '2025-12-31' AS snapshot_date, greatest(opening_qty, 0) AS stock,
           0::BIGINT AS transit
    FROM positions LEFT JOIN opening_stock USING (sku_id, warehouse_id)
    UNION ALL
    SELECT d.is_final, d.sku_id, d.warehouse_id, day, greatest(0, stock + net)::BIGINT, d.transit
    FROM ledger l
    JOIN days d
      ON d.is_final = l.is_final AND d.sku_id = l.sku_id AND d.warehouse_id = l.warehouse_id AND day = snapshot_date + 1
)
SELECT sku_id, warehouse_id, snapshot_date,
       max(stock) FILTER (NOT is_final) AS stock_before, max(stock) FILTER (is_final) AS stock_after,
       max(transit) FILTER (NOT is_final) AS transit_before, max(transit) FILTER (is_final) AS transit_after
FROM ledger
WHERE year(snapshot_date) = 2026
GROUP BY ALL
HAVING stock_before IS DISTINCT FROM stock_after OR transit_before IS DISTINCT FROM transit_after
