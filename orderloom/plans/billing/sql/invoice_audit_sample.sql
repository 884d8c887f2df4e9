SELECT
    inv_reference, inv_seq, inv_amount,
    (sum(inv_amount) OVER (ORDER BY inv_reference, inv_seq))::DECIMAL(20, 0) AS cumulative_amount,
    ((cumulative_amount::HUGEINT + 125000) // 250000
        - ((cumulative_amount - inv_amount)::HUGEINT + 125000) // 250000)::BIGINT AS n_hits
FROM po_invoices
WHERE inv_amount > 0
QUALIFY n_hits > 0
