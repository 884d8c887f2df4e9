-- uses: winning_invoices
SELECT
    inv_reference, inv_seq, inv_ref_pay, inv_date, invoice_status AS inv_status, invoice_hold_reason AS inv_hold_reason,
    inv_amount, invoice_description AS inv_description, change
FROM winning_invoices
QUALIFY row_number() OVER (PARTITION BY inv_reference, inv_seq ORDER BY changed_at DESC, src_row DESC) = 1
UNION ALL
SELECT
    inv_reference, inv_seq, inv_ref_pay, inv_date, inv_status, inv_hold_reason, inv_amount, inv_description, 'unchanged'
FROM po_invoices ANTI JOIN winning_invoices USING (inv_reference, inv_seq)
