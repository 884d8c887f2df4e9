WITH parsed AS (
    SELECT
        line_no,
        file_name,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){17}') AS well_formed,
        CASE WHEN well_formed THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
            lambda x: nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
        ) END AS f
    FROM feed_csv
    WHERE line_text <> '' AND NOT starts_with(line_text, 'ORDER_REF,')
)
SELECT
    line_no, file_name, well_formed, f[1] AS order_ref, f[2] AS order_date, f[3] AS supplier_name,
    f[4] AS supp_contact_name, f[5] AS supp_address, f[6] AS supp_contact_number, f[7] AS supp_email,
    f[8] AS order_total_amount, f[9] AS order_description, f[10] AS order_status, f[11] AS order_line_amount,
    f[12] AS invoice_reference, f[13] AS invoice_date, f[14] AS invoice_status, f[15] AS invoice_hold_reason,
    f[16] AS invoice_amount, f[17] AS invoice_description
FROM parsed
