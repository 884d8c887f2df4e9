SELECT 'orders' AS table_name, 'foreign_key:suppliers' AS rule, concat(order_ref) AS row_key,
    supplier_id::VARCHAR AS missing_key
FROM draft_orders ANTI JOIN draft_suppliers USING (supplier_id)
WHERE supplier_id IS NOT NULL
UNION ALL
SELECT 'order_lines', 'foreign_key:orders', concat(ord_line_seq, '|', order_ref, '|', order_ref_line_id), order_ref
FROM draft_lines ANTI JOIN draft_orders USING (order_ref)
WHERE order_ref <> ''
UNION ALL
SELECT 'order_lines', 'foreign_key:invoices', concat(ord_line_seq, '|', order_ref, '|', order_ref_line_id),
    inv_seq || '|' || inv_reference
FROM draft_lines ANTI JOIN draft_invoices USING (inv_seq, inv_reference)
WHERE inv_seq IS NOT NULL AND inv_reference <> ''
