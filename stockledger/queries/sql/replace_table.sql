-- The raw table holds the widened purchase orders.
-- uses: widen_raw_types
SELECT * FROM widen_raw_types
