-- The lines of typed_feed with their reason for rejection, given known_orders.
SELECT
    l.*,
    CASE
        WHEN o.order_ref IS NULL THEN 'orphan'
        WHEN line_id IS NULL OR pay_invalid THEN 'bad_reference'
        WHEN line_invalid OR (row_kind = 'invoiced_line' AND inv_invalid) THEN 'bad_amount'
        WHEN length(order_description) > 200 OR length(order_status) > 10 THEN 'too_long'
        WHEN row_kind = 'invoiced_line'
            AND (length(invoice_status) > 10 OR length(invoice_hold_reason) > 100 OR length(invoice_description) > 200)
            THEN 'too_long'
    END AS reason
FROM typed_feed l
LEFT JOIN known_orders o ON o.order_ref = l.parent_ref
WHERE row_kind <> 'header'
