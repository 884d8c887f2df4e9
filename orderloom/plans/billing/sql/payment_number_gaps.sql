SELECT
    inv_reference,
    lag(inv_ref_pay, 1, 0) OVER (PARTITION BY inv_reference ORDER BY inv_ref_pay) + 1 AS gap_from,
    inv_ref_pay - 1 AS gap_to,
    gap_to - gap_from + 1 AS n_missing
FROM (SELECT DISTINCT inv_reference, inv_ref_pay FROM po_invoices WHERE inv_ref_pay >= 1)
QUALIFY n_missing > 0
