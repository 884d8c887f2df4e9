-- uses: winning_lines
SELECT
    parent_ref AS order_ref, ord_line_seq, line_id AS order_ref_line_id, order_description AS line_description,
    order_status AS line_status, line_amount, change
FROM winning_lines
UNION ALL
SELECT order_ref, ord_line_seq, order_ref_line_id, line_description, line_status, line_amount, 'unchanged'
FROM po_lines s ANTI JOIN winning_lines u ON u.parent_ref = s.order_ref AND u.ord_line_seq = s.ord_line_seq
