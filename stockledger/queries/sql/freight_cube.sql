-- Freight by every combination of warehouse, carrier and month.
-- uses: resolve_orders, latest_reports
SELECT grouping(warehouse_id, carrier_id, ship_month)::INTEGER AS grouping_mask, warehouse_id, carrier_id, ship_month,
       count(*) AS n_shipments, count(DISTINCT store_id) AS n_stores, sum(fulfilled_qty)::BIGINT AS shipped_qty,
       coalesce(sum(work), 0) AS tonne_km, count(*) - count(work) AS n_unmeasured
FROM (
    SELECT warehouse_id, carrier_id, date_trunc('month', ship_date)::DATE AS ship_month, store_id, fulfilled_qty,
           if(weight_kg > 0 AND distance_km > 0, fulfilled_qty * weight_kg * distance_km / 1000, NULL) AS work
    FROM resolve_orders LEFT JOIN latest_reports USING (order_id) LEFT JOIN products USING (sku_id)
    WHERE fulfilled_qty > 0
)
GROUP BY CUBE (warehouse_id, carrier_id, ship_month)
HAVING count(*) > 0
