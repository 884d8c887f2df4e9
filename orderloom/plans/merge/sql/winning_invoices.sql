-- The invoice of each winning line update, keyed like the row that it restates or inserts.
-- uses: winning_lines
SELECT
    u.* EXCLUDE change,
    coalesce(
        s.inv_seq,
        coalesce(highest, 0)
            + row_number() OVER (PARTITION BY u.inv_reference, s.inv_seq IS NULL ORDER BY parent_ref, ord_line_seq)
    ) AS inv_seq,
    CASE
        WHEN s.inv_seq IS NULL THEN 'inserted'
        WHEN (u.inv_ref_pay, u.inv_date, invoice_status, invoice_hold_reason, u.inv_amount, invoice_description)
            IS DISTINCT FROM (s.inv_ref_pay, s.inv_date, inv_status, inv_hold_reason, s.inv_amount, inv_description)
            THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM winning_lines u
LEFT JOIN po_invoices s
    ON s.inv_seq = stored_seq AND s.inv_reference = stored_reference AND s.inv_reference = u.inv_reference
LEFT JOIN (SELECT inv_reference, max(inv_seq) AS highest FROM po_invoices GROUP BY ALL) h
    ON h.inv_reference = u.inv_reference
WHERE u.inv_reference IS NOT NULL
