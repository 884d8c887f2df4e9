SELECT order_ref, string_agg(DISTINCT text, ',' ORDER BY text) AS invoice_references
FROM (
    SELECT order_ref, concat(inv_reference, '.' || inv_ref_pay) AS text
    FROM po_lines JOIN po_invoices USING (inv_seq, inv_reference)
)
GROUP BY order_ref
