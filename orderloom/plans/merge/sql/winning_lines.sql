-- The latest acceptable update of each line, with its place in the order and the stored row it restates.
-- uses: known_orders = upsert_orders, assessed_lines
WITH latest AS (
    SELECT * FROM assessed_lines
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY parent_ref, line_id ORDER BY changed_at DESC, src_row DESC) = 1
),
stored AS (
    SELECT * FROM po_lines QUALIFY ord_line_seq = max(ord_line_seq) OVER (PARTITION BY order_ref, order_ref_line_id)
)
SELECT
    u.*,
    coalesce(
        s.ord_line_seq,
        coalesce(highest, 0) + row_number() OVER (PARTITION BY parent_ref, s.ord_line_seq IS NULL ORDER BY line_id)
    ) AS ord_line_seq,
    s.inv_seq AS stored_seq,
    s.inv_reference AS stored_reference,
    CASE
        WHEN s.ord_line_seq IS NULL THEN 'inserted'
        WHEN (order_description, order_status, u.line_amount)
            IS DISTINCT FROM (line_description, line_status, s.line_amount) THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM latest u
LEFT JOIN stored s ON s.order_ref = parent_ref AND s.order_ref_line_id = line_id
LEFT JOIN (SELECT order_ref, max(ord_line_seq) AS highest FROM po_lines GROUP BY ALL) h ON h.order_ref = parent_ref
