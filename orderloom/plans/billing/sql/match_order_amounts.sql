-- uses: order_line_totals
SELECT
    order_ref, supplier_id, total_amount,
    coalesce(t.line_total, 0) AS line_total,
    coalesce(t.invoice_total, 0) AS invoice_total,
    (coalesce(t.line_total, 0) - total_amount)::DECIMAL(20, 0) AS line_gap,
    (coalesce(t.invoice_total, 0) - total_amount)::DECIMAL(20, 0) AS invoice_gap,
    n_price_differences,
    CASE sign(invoice_gap) WHEN 1 THEN 'over' WHEN -1 THEN 'under' WHEN 0 THEN 'exact' ELSE 'unknown' END AS billing
FROM order_line_totals t
