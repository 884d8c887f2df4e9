-- uses: order_feed = distinct_updates, typed_feed
SELECT
    src_row AS update_id, changed_at, order_ref, supplier_name, invoice_reference, row_kind, contact_number,
    order_day AS order_date, inv_date AS invoice_date, total_amount AS order_total_amount,
    line_amount AS order_line_amount, inv_amount AS invoice_amount, any_invalid AS amount_invalid
FROM typed_feed
