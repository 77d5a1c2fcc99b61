-- Every active position on every day.
-- uses: active_keys, calendar
SELECT sku_id, warehouse_id, unnest((SELECT list(day) FROM calendar)) AS snapshot_date FROM active_keys
