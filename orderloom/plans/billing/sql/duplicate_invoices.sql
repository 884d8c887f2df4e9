SELECT
    inv_reference, inv_seq, supplier_id, inv_amount, inv_date,
    lag(inv_reference) OVER series AS prior_reference,
    lag(inv_seq) OVER series AS prior_seq,
    (inv_date - lag(inv_date) OVER series)::INT AS days_apart
FROM po_invoices
JOIN po_orders ON order_ref = inv_reference[5:16]
WHERE inv_date IS NOT NULL AND inv_amount > 0
WINDOW series AS (PARTITION BY supplier_id, inv_amount ORDER BY inv_date, inv_reference, inv_seq)
QUALIFY days_apart <= 7
