-- uses: format_orders, invoice_lists
SELECT
    order_ref AS order_reference, order_date_long AS order_date, supplier_upper AS supplier_name, order_total_amount,
    ord_status AS order_status, invoice_references
FROM po_orders
SEMI JOIN po_suppliers USING (supplier_id)
JOIN format_orders USING (order_ref)
LEFT JOIN invoice_lists USING (order_ref)
QUALIFY row_number() OVER (ORDER BY total_amount DESC NULLS FIRST, order_ref) = 3
