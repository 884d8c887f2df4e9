SELECT
    supplier_id,
    count(*) AS n_pending,
    coalesce(sum(inv_amount) FILTER (age <= 30), 0)::DECIMAL(20, 0) AS amount_0_30,
    coalesce(sum(inv_amount) FILTER (age > 30 AND age <= 60), 0)::DECIMAL(20, 0) AS amount_31_60,
    coalesce(sum(inv_amount) FILTER (age > 60 AND age <= 90), 0)::DECIMAL(20, 0) AS amount_61_90,
    coalesce(sum(inv_amount) FILTER (age > 90), 0)::DECIMAL(20, 0) AS amount_over_90,
    coalesce(sum(inv_amount) FILTER (age IS NULL), 0)::DECIMAL(20, 0) AS amount_undated,
    min(inv_date) AS oldest_date
FROM (SELECT *, DATE '2017-12-31' - inv_date AS age FROM po_invoices WHERE upper(inv_status) = 'PENDING')
LEFT JOIN po_orders ON order_ref = inv_reference[5:16]
GROUP BY supplier_id
