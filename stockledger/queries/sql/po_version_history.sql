-- The steps that change something, each valid until the next.
-- uses: po_steps
WITH effective AS (
    SELECT * FROM po_steps
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY po_id ORDER BY changed_at NULLS FIRST, change_id)
), versions AS (
    SELECT *, count(state) OVER in_time AS version_no, lead(changed_at) OVER in_time AS valid_to
    FROM effective
    WINDOW in_time AS (PARTITION BY po_id ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT po_id, version_no, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current, unnest(state)
FROM versions
WHERE state IS NOT NULL
