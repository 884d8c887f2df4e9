-- The merged lines with the invoice rows they point to after the merge.
-- uses: upsert_order_lines, winning_invoices
SELECT m.*, coalesce(u.inv_seq, s.inv_seq) AS inv_seq, coalesce(u.inv_reference, s.inv_reference) AS inv_reference
FROM upsert_order_lines m
LEFT JOIN po_lines s ON s.order_ref = m.order_ref AND s.ord_line_seq = m.ord_line_seq
LEFT JOIN winning_invoices u ON u.parent_ref = m.order_ref AND u.ord_line_seq = m.ord_line_seq
