-- uses: split_contacts
SELECT
    supplier_name, contact_name AS supplier_contact_name, contact_no_1, contact_no_2, count(*) AS total_orders,
    format('{:>14}', format('{:,}', sum(total_amount)::BIGINT) || '.00') AS order_total_amount
FROM po_orders
JOIN po_suppliers USING (supplier_id)
JOIN split_contacts USING (supplier_id)
WHERE order_date BETWEEN DATE '2017-01-01' AND DATE '2017-08-31'
GROUP BY supplier_name, contact_name, contact_number, contact_no_1, contact_no_2
