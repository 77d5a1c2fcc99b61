-- The ledger stepped through thirteen months, over the given rows and the first good landed record of each new key.
-- uses: landed_records
WITH RECURSIVE readable AS (
    SELECT *
    FROM landed_records
    JOIN (VALUES ('sales_orders', 'NNNNDND'), ('purchase_orders', 'NNNNDDDNN'), ('count_sheets', 'NNDN--'))
        AS layouts (table_name, kinds) USING (table_name)
    WHERE len(texts) = len(kinds) AND list_bool_and([
        texts[i] IS NULL OR CASE kinds[i] WHEN 'N' THEN numbers[i] NOTNULL WHEN 'D' THEN dates[i] NOTNULL ELSE true END
        FOR i IN generate_series(1, len(kinds))
    ])
), sales AS MATERIALIZED (
    SELECT DISTINCT ON (order_id) *
    FROM (
        SELECT '' AS file_path, 0 AS line_no, order_id, sku_id, warehouse_id, order_date, requested_qty
        FROM sales_orders
        UNION ALL
        SELECT file_path, line_no, numbers[1], numbers[2], numbers[4], dates[5], numbers[6]
        FROM readable
        WHERE table_name = 'sales_orders' AND list_count(list_select(numbers, [1, 2, 4])) = 3 AND numbers[6] > 0
          AND year(dates[5]) >= 2027
    )
    ORDER BY file_path, line_no
), purchases AS MATERIALIZED (
    SELECT DISTINCT ON (po_id) *
    FROM (
        SELECT '' AS file_path, 0 AS line_no, * EXCLUDE (supplier_id, promised_date) FROM purchase_orders
        UNION ALL
        SELECT file_path, line_no, numbers[1], numbers[3], numbers[4], dates[5], dates[7], numbers[8], numbers[9]
        FROM readable
        WHERE table_name = 'purchase_orders' AND list_count(list_select(numbers, [1, 3, 4])) = 3
          AND year(dates[5]) >= 2027 AND coalesce(year(dates[7]) >= 2027, true)
    )
    ORDER BY file_path, line_no
), counts AS (
    SELECT DISTINCT ON (sku_id, warehouse_id, day) sku_id, warehouse_id, day, counted_qty
    FROM (
        SELECT '' AS file_path, 0 AS line_no, sku_id, warehouse_id, count_date AS day, counted_qty
        FROM count_observations
        UNION ALL
        SELECT file_path, line_no, numbers[1], numbers[2], dates[3], numbers[4]
        FROM readable
        WHERE table_name = 'count_sheets' AND list_count(numbers[1:2]) = 2 AND year(dates[3]) >= 2027
    )
    ORDER BY file_path, line_no
), positions AS MATERIALIZED (
    SELECT sku_id, warehouse_id, greatest(coalesce(sum(size)::DOUBLE / nullif(count(size), 0), 5) / 30, 0.5) AS daily
    FROM (
        SELECT sku_id, warehouse_id, if(requested_qty > 0, requested_qty, NULL) AS size FROM sales
        UNION ALL
        SELECT sku_id, warehouse_id, NULL FROM purchases
    )
    GROUP BY ALL
), changes AS MATERIALIZED (
    SELECT sku_id, warehouse_id, day, sum(units) AS net
    FROM (
        SELECT sku_id, warehouse_id, order_date AS day, -requested_qty AS units FROM sales WHERE requested_qty > 0
        UNION ALL
        SELECT sku_id, warehouse_id, received_date, received_qty FROM purchases WHERE received_qty > 0
    )
    GROUP BY ALL
), ledger AS (
    SELECT sku_id, warehouse_id, DATE '2025-12-31' AS day, greatest(opening_qty, 0) AS stock
    FROM positions LEFT JOIN opening_stock USING (sku_id, warehouse_id)
    UNION ALL
    SELECT l.sku_id, l.warehouse_id, l.day + 1, greatest(0, stock + coalesce(net, 0))::BIGINT
    FROM ledger l
    LEFT JOIN changes c ON c.sku_id = l.sku_id AND c.warehouse_id = l.warehouse_id AND c.day = l.day + 1
    WHERE l.day < DATE '2027-01-31'
), january AS (
    SELECT sku_id, warehouse_id, day, stock,
           greatest(0, sum(ordered_qty * ((order_date <= day)::INTEGER
               - coalesce(received_date <= day, false)::INTEGER)) FILTER (ordered_qty > 0))::BIGINT AS in_transit_qty
    FROM ledger LEFT JOIN purchases USING (sku_id, warehouse_id)
    WHERE year(day) = 2027
    GROUP BY sku_id, warehouse_id, day, stock
)
SELECT day AS snapshot_date, sku_id, warehouse_id, stock AS theoretical_stock, trunc(daily * 5)::BIGINT AS safety_stock,
       safety_stock * 3 // 2 AS reorder_point, in_transit_qty, floor(daily * 100 + 0.5) / 100 AS avg_daily_demand,
       abc_curve AS curve, if(counted_qty >= 0, counted_qty, NULL) AS physical_stock,
       physical_stock IS NOT NULL AS is_counted
FROM january
JOIN positions USING (sku_id, warehouse_id)
LEFT JOIN counts USING (sku_id, warehouse_id, day)
LEFT JOIN products USING (sku_id)
