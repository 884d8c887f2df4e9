-- uses: numbered_lines
SELECT
    parent_ref AS order_ref, ord_line_seq, line_id AS order_ref_line_id, order_description AS line_description,
    order_status AS line_status, line_amount, inv_seq, inv_reference
FROM numbered_lines
