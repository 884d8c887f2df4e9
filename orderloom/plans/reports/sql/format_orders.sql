SELECT
    order_ref,
    format('{:>14}', format('{:,}', total_amount::BIGINT) || '.00') AS order_total_amount,
    upper(strftime(order_date, '%b-%y')) AS order_period,
    strftime(order_date, '%B %-d,%Y') AS order_date_long,
    upper(supplier_name) AS supplier_upper,
    array_to_string(list_transform(
        regexp_extract_all(lower(supplier_name), '[\pL\pN]+|[^\pL\pN]+'), lambda run: upper(run[1]) || run[2:]
    ), '') AS supplier_title
FROM po_orders
LEFT JOIN po_suppliers USING (supplier_id)
