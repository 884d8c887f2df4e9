-- The summary of orders and invoices with each row's place in the printed report.
-- uses: invoice_totals, order_actions, format_orders
SELECT
    row_number() OVER (ORDER BY order_date DESC NULLS FIRST, order_ref, inv_reference) AS line_no,
    CASE WHEN regexp_full_match(right(order_ref, 10), '\d{10}')
        THEN right(order_ref, 10)::BIGINT END AS order_reference,
    order_period,
    supplier_title AS supplier_name,
    order_total_amount,
    ord_status AS order_status,
    inv_reference AS invoice_reference,
    format('{:>14}', format('{:,}', invoice_total::BIGINT) || '.00') AS invoice_total_amount,
    action
FROM po_orders
SEMI JOIN po_suppliers USING (supplier_id)
JOIN format_orders USING (order_ref)
JOIN order_actions USING (order_ref)
JOIN invoice_totals ON inv_reference[5:16] = order_ref
