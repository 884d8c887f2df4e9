-- uses: invoice_lists
SELECT
    supplier_id,
    (row_number() OVER (PARTITION BY supplier_id ORDER BY total_amount DESC NULLS FIRST, order_ref))::INT AS position,
    order_ref, order_date, total_amount, invoice_references
FROM po_orders
LEFT JOIN invoice_lists USING (order_ref)
QUALIFY position <= 3
