-- uses: numbered_summary
SELECT
    line_no,
    translate(
        rpad(concat(order_reference), 18, ' ') || rpad(concat(order_period), 13, ' ') || rpad(supplier_name, 30, ' ')
            || rpad(concat(order_total_amount), 22, ' ') || rpad(concat(order_status), 17, ' ')
            || rpad(invoice_reference, 20, ' ') || rpad(concat(invoice_total_amount), 22, ' ') || action,
        E'\r\n',
        '  '
    ) AS line
FROM numbered_summary
