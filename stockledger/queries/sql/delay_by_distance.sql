-- Lateness per band of 200 km.
-- uses: build_shipments
SELECT 200 * floor(distance_km / 200)::BIGINT AS band_start_km, count(*) AS n_delivered,
       count(*) FILTER (delay > 0) AS n_late, n_late / n_delivered AS late_share,
       avg(delay) FILTER (delay > 0) AS mean_late_days
FROM (SELECT distance_km, actual_delivery_date - promised_delivery_date AS delay FROM build_shipments)
WHERE delay IS NOT NULL AND distance_km >= 0
GROUP BY 1
