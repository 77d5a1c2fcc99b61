-- Each delay against the usual range for its distance.
-- uses: latest_reports
SELECT DISTINCT order_id, distance_km, trunc(greatest(distance_km / 400, 0.5))::BIGINT AS min_delay_days,
       trunc(5 * greatest(distance_km / 400, 0.5))::BIGINT AS max_delay_days,
       actual_delivery_date - promised_delivery_date AS delay_days, delay_days > max_delay_days AS is_unexplained
FROM sales_orders JOIN latest_reports USING (order_id)
WHERE distance_km > 0
