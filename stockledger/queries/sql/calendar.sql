-- Every day of the default period.
SELECT DATE '2026-01-01' + CAST(range AS INTEGER) AS day FROM range(365)
