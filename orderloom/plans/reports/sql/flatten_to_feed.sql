WITH headed AS (
    SELECT
        o.*, supplier_name, contact_name AS supp_contact_name, address AS supp_address,
        contact_number AS supp_contact_number, email AS supp_email
    FROM po_orders o JOIN po_suppliers USING (supplier_id)
)
SELECT
    order_ref, upper(strftime(order_date, '%d-%b-%Y')) AS order_date,
    supplier_name, supp_contact_name, supp_address, supp_contact_number, supp_email,
    format('{:,}', total_amount::BIGINT) AS order_total_amount, ord_description AS order_description,
    ord_status AS order_status
FROM headed
UNION ALL BY NAME
SELECT
    order_ref || '-' || order_ref_line_id AS order_ref,
    supplier_name, supp_contact_name, supp_address, supp_contact_number, supp_email,
    line_description AS order_description, line_status AS order_status,
    coalesce(format('{:,}', line_amount::BIGINT), ',') AS order_line_amount,
    i.inv_reference || concat('.' || inv_ref_pay) AS invoice_reference,
    upper(strftime(inv_date, '%d-%b-%Y')) AS invoice_date, inv_status AS invoice_status,
    inv_hold_reason AS invoice_hold_reason, format('{:,}', inv_amount::BIGINT) AS invoice_amount,
    inv_description AS invoice_description
FROM headed
JOIN po_lines l USING (order_ref)
LEFT JOIN po_invoices i ON i.inv_seq = l.inv_seq AND i.inv_reference = l.inv_reference
