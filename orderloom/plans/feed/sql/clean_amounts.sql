-- uses: typed_feed
SELECT
    src_row,
    total_amount AS order_total_amount, total_invalid AS order_total_amount_invalid,
    line_amount AS order_line_amount, line_invalid AS order_line_amount_invalid,
    inv_amount AS invoice_amount, inv_invalid AS invoice_amount_invalid
FROM typed_feed
