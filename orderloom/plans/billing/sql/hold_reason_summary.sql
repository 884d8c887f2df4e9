SELECT
    lower(trim(inv_hold_reason, ' ')) AS reason,
    count(*) AS n_invoices,
    count(*) FILTER (upper(inv_status) = 'PENDING') AS n_pending,
    coalesce(sum(inv_amount), 0)::DECIMAL(20, 0) AS held_amount,
    count(DISTINCT supplier_id) AS n_suppliers,
    count(*) / sum(count(*)) OVER () AS share
FROM po_invoices
LEFT JOIN po_orders ON order_ref = inv_reference[5:16]
WHERE reason <> ''
GROUP BY reason
