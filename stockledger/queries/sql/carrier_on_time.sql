-- Punctuality and transit time per listed carrier.
-- uses: build_shipments
SELECT carrier_id, on_time_reliability, count(actual_delivery_date) AS n_delivered,
       avg((actual_delivery_date <= promised_delivery_date)::INTEGER) AS on_time_rate,
       avg(actual_delivery_date - ship_date) FILTER (actual_delivery_date >= ship_date) AS mean_transit_days
FROM carriers LEFT JOIN build_shipments USING (carrier_id)
GROUP BY ALL
