SELECT
    order_ref,
    CASE
        WHEN order_ref IN (SELECT order_ref FROM po_lines WHERE inv_reference IS NULL) THEN 'To verify'
        WHEN order_ref IN (SELECT inv_reference[5:16] FROM po_invoices WHERE upper(inv_status) = 'PENDING')
            THEN 'To follow up'
        ELSE 'OK'
    END AS action
FROM po_orders
