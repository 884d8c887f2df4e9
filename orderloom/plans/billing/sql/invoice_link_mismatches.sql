SELECT
    l.order_ref, ord_line_seq, inv_reference, line_amount, inv_reference[5:16] AS named_order_ref,
    own.supplier_id, named.supplier_id AS named_supplier_id,
    CASE
        WHEN own.order_ref IS NULL OR named.order_ref IS NULL THEN 'unknown_order'
        WHEN own.supplier_id = named.supplier_id THEN 'same_supplier'
        ELSE 'other_supplier'
    END AS kind
FROM po_lines l
LEFT JOIN po_orders own ON own.order_ref = l.order_ref
LEFT JOIN po_orders named ON named.order_ref = inv_reference[5:16]
WHERE inv_reference[5:16] <> l.order_ref
