WITH lines AS (
    SELECT DISTINCT update_id, nullif(order_ref[:12], '') AS parent_ref, changed_at
    FROM feed_updates
    WHERE order_line_amount <> ''
),
headers AS (
    SELECT order_ref AS parent_ref, min(changed_at) AS first_header_at
    FROM feed_updates
    WHERE concat(order_line_amount) = ''
    GROUP BY order_ref
)
SELECT update_id, parent_ref, changed_at, first_header_at
FROM lines
LEFT JOIN headers USING (parent_ref)
ANTI JOIN po_orders ON order_ref = parent_ref
WHERE first_header_at IS NULL OR epoch_us(first_header_at) - epoch_us(changed_at) > 3600e6
