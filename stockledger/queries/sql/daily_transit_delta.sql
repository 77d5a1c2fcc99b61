-- The net of each day's transit events.
-- uses: transit_events
SELECT sku_id, warehouse_id, day, sum(transit_delta)::BIGINT AS transit_delta FROM transit_events GROUP BY ALL
