-- uses: upsert_invoices, relinked_lines
SELECT
    order_ref, supplier_id, total_amount,
    count(ord_line_seq) AS n_lines,
    sum(line_amount)::DECIMAL(20, 0) AS line_total,
    count(i.inv_seq) AS n_invoices,
    sum(inv_amount)::DECIMAL(20, 0) AS invoice_total,
    CASE
        WHEN count(l.inv_reference) < count(ord_line_seq) THEN 'To verify'
        WHEN order_ref IN (SELECT inv_reference[5:16] FROM upsert_invoices WHERE upper(inv_status) = 'PENDING')
            THEN 'To follow up'
        ELSE 'OK'
    END AS action
FROM known_orders
LEFT JOIN relinked_lines l USING (order_ref)
LEFT JOIN upsert_invoices i ON i.inv_seq = l.inv_seq AND i.inv_reference = l.inv_reference
GROUP BY order_ref, supplier_id, total_amount
