-- Each order's last state.
-- uses: po_steps
SELECT po_id, unnest(state)
FROM (
    SELECT * FROM po_steps
    QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
WHERE state IS NOT NULL
