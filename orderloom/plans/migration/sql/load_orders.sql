-- uses: settled_headers
SELECT
    order_ref, supplier_id, order_day AS order_date, total_amount, order_description AS ord_description,
    order_status AS ord_status
FROM settled_headers
WHERE reason IS NULL
