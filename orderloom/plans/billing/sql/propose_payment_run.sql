WITH pending AS (
    SELECT
        inv_reference, inv_seq, inv_amount, supplier_id, inv_date,
        CASE
            WHEN supplier_id IS NULL OR inv_amount IS NULL THEN 'incomplete'
            WHEN inv_hold_reason IS NOT NULL THEN 'held'
            WHEN inv_amount < 0 THEN 'credit'
            WHEN inv_amount > (
                SELECT coalesce(sum(line_amount), 0) FROM po_lines l
                WHERE l.order_ref = o.order_ref AND l.inv_seq = i.inv_seq AND l.inv_reference = i.inv_reference
                    AND upper(line_status) = 'RECEIVED'
            ) THEN 'unmatched'
            ELSE 'payable'
        END AS outcome
    FROM po_invoices i LEFT JOIN po_orders o ON o.order_ref = i.inv_reference[5:16]
    WHERE upper(inv_status) = 'PENDING'
),
offset_rows AS (
    SELECT
        *,
        coalesce(sum(-inv_amount) FILTER (outcome = 'credit') OVER (PARTITION BY supplier_id), 0)
        - coalesce(sum(inv_amount) FILTER (outcome = 'payable') OVER earlier, 0) AS credit_left
    FROM pending
    WINDOW earlier AS (
        PARTITION BY supplier_id ORDER BY inv_date NULLS LAST, inv_reference, inv_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    inv_reference, inv_seq, inv_amount, supplier_id, outcome,
    if(outcome = 'payable', least(inv_amount, greatest(credit_left, 0)), 0)::DECIMAL(10, 0) AS credit_applied,
    if(outcome = 'payable', inv_amount - credit_applied, 0)::DECIMAL(10, 0) AS pay_amount
FROM offset_rows
