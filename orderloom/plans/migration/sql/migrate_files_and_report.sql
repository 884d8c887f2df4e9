-- uses: order_feed = extract_records, po_suppliers = load_suppliers, po_orders = load_orders
-- uses: po_lines = load_order_lines, po_invoices = load_invoices
-- uses: export_fixed_width, nth_highest_order, supplier_order_totals
SELECT report, translate(line, E'\r\n', '  ') AS line
FROM (
    SELECT 'order_invoice_summary' AS report, line FROM export_fixed_width
    UNION ALL
    SELECT
        'nth_highest_order',
        rpad(order_reference, 18, ' ') || rpad(coalesce(order_date, ''), 21, ' ') || rpad(supplier_name, 20, ' ')
            || rpad(coalesce(order_total_amount, ''), 25, ' ') || rpad(coalesce(order_status, ''), 15, ' ')
            || coalesce(invoice_references, '')
    FROM nth_highest_order
    UNION ALL
    SELECT
        'supplier_order_totals',
        rpad(supplier_name, 30, ' ') || rpad(supplier_contact_name, 25, ' ') || rpad(contact_no_1, 25, ' ')
            || rpad(contact_no_2, 25, ' ') || rpad(total_orders::VARCHAR, 10, ' ') || coalesce(order_total_amount, '')
    FROM supplier_order_totals
)
