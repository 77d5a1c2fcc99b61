-- The overlap of each SKU's surpluses with its needs, both largest first.
-- uses: days_of_cover, in_transit
WITH gaps AS (
    SELECT sku_id, warehouse_id, theoretical_stock - recent_qty AS surplus, -surplus - in_transit_qty AS need
    FROM days_of_cover JOIN in_transit USING (sku_id, warehouse_id, snapshot_date)
    WHERE snapshot_date = DATE '2026-12-31'
), donors AS (
    SELECT sku_id, warehouse_id AS from_warehouse_id, surplus,
           sum(surplus) OVER (PARTITION BY sku_id ORDER BY surplus DESC, warehouse_id) AS given
    FROM gaps WHERE surplus > 0
), receivers AS (
    SELECT sku_id, warehouse_id AS to_warehouse_id, need,
           sum(need) OVER (PARTITION BY sku_id ORDER BY need DESC, warehouse_id) AS taken
    FROM gaps WHERE need > 0
)
SELECT sku_id, from_warehouse_id, to_warehouse_id,
       (least(given, taken) - greatest(given - surplus, taken - need))::BIGINT AS transfer_qty
FROM donors JOIN receivers USING (sku_id)
WHERE transfer_qty > 0
