-- uses: po_suppliers = load_suppliers, po_orders = load_orders, po_lines = load_order_lines
-- uses: po_invoices = load_invoices, order_line_totals
SELECT
    order_ref, supplier_id, supplier_name, order_date, total_amount, n_lines, line_total, n_invoices, invoice_total,
    TIMESTAMPTZ '2018-04-01 00:00:00+00' AS created_date, 'MIGRATOR' AS created_by
FROM order_line_totals
JOIN po_suppliers USING (supplier_id)
