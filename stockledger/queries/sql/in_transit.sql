-- Each day sums the transit events up to it.
-- uses: daily_spine, transit_events
SELECT sku_id, warehouse_id, snapshot_date,
       coalesce(sum(e.transit_delta) FILTER (day = snapshot_date), 0)::BIGINT AS transit_delta,
       greatest(0, sum(e.transit_delta) FILTER (day <= snapshot_date))::BIGINT AS in_transit_qty,
       greatest(0, sum(e.transit_delta) FILTER (day BETWEEN DATE '2026-01-01' AND snapshot_date))::BIGINT
           AS in_transit_no_carry
FROM daily_spine LEFT JOIN transit_events e USING (sku_id, warehouse_id)
GROUP BY sku_id, warehouse_id, snapshot_date
