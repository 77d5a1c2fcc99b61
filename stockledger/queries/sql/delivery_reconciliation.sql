-- The orders on which reports and ledger disagree.
-- uses: allocate_orders, latest_reports
WITH reports AS (
    SELECT * FROM latest_reports
    JOIN (SELECT order_id, count(DISTINCT event_id) AS n_events FROM delivery_events GROUP BY ALL) USING (order_id)
)
SELECT order_id,
       CASE WHEN fulfilled_qty = 0 THEN if(event_id IS NULL, NULL, 'not_served')
            WHEN event_id IS NULL THEN 'no_report'
            WHEN ship_date < order_date OR actual_delivery_date < ship_date THEN 'reversed_dates'
            WHEN actual_delivery_date IS NULL THEN 'not_delivered' END AS issue,
       coalesce(n_events, 0) AS n_events, event_id, carrier_id
FROM allocate_orders LEFT JOIN reports USING (order_id)
WHERE issue IS NOT NULL
UNION ALL
SELECT order_id, 'unknown_order', n_events, event_id, carrier_id FROM reports ANTI JOIN sales_orders USING (order_id)
