-- An export keeps every row.
-- uses: row_counts
SELECT * FROM row_counts
