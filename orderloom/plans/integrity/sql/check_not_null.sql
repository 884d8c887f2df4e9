-- uses: draft_cells
SELECT table_name, 'not_null:' || name AS rule, row_key
FROM draft_cells
WHERE coalesce(value, '') = ''
    AND (
        name IN ('supplier_id', 'supplier_name', 'contact_name', 'address', 'contact_number')
        OR name IN ('order_ref', 'ord_line_seq', 'order_ref_line_id', 'inv_seq')
        OR (table_name = 'invoices' AND name = 'inv_reference')
    )
