-- Each delivery day looks back over two spans of 90 days.
-- uses: judged_receipts
SELECT supplier_id, day AS received_date,
       count(*) FILTER (age BETWEEN 0 AND 89) AS n_recent, avg(good) FILTER (age BETWEEN 0 AND 89) AS otif_recent,
       count(*) FILTER (age BETWEEN 90 AND 179) AS n_earlier, avg(good) FILTER (age BETWEEN 90 AND 179) AS otif_earlier
FROM (
    SELECT supplier_id, day, day - received_date AS age, (on_time AND in_full)::INTEGER AS good
    FROM (SELECT DISTINCT supplier_id, received_date AS day FROM judged_receipts)
    JOIN judged_receipts USING (supplier_id)
)
GROUP BY supplier_id, day
