SELECT
    inv_reference[5:16] AS order_ref,
    count(*) FILTER (upper(inv_status) = 'PAID') AS n_paid,
    count(*) FILTER (upper(inv_status) = 'PENDING') AS n_pending,
    count(*) - n_paid - n_pending AS n_other
FROM po_invoices
GROUP BY order_ref
