-- Every order with counts and sums over its lines and the invoice rows they point to.
SELECT
    order_ref, supplier_id, order_date, total_amount,
    count(ord_line_seq) AS n_lines,
    sum(line_amount)::DECIMAL(20, 0) AS line_total,
    count(i.inv_seq) AS n_invoices,
    sum(inv_amount)::DECIMAL(20, 0) AS invoice_total,
    count(*) FILTER (line_amount <> inv_amount) AS n_price_differences
FROM po_orders
LEFT JOIN po_lines l USING (order_ref)
LEFT JOIN po_invoices i ON i.inv_seq = l.inv_seq AND i.inv_reference = l.inv_reference
GROUP BY ALL
