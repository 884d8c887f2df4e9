-- uses: numbered_lines
SELECT
    inv_reference, inv_seq, inv_ref_pay, inv_date, invoice_status AS inv_status, invoice_hold_reason AS inv_hold_reason,
    inv_amount, invoice_description AS inv_description
FROM numbered_lines
WHERE inv_reference IS NOT NULL
