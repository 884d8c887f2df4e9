-- uses: known_suppliers = upsert_suppliers, assessed_headers
WITH latest AS (
    SELECT
        order_ref, supplier_id, order_day AS order_date, total_amount, order_description AS ord_description,
        order_status AS ord_status
    FROM assessed_headers
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_ref ORDER BY changed_at DESC, src_row DESC) = 1
)
SELECT
    u.*,
    CASE
        WHEN s.order_ref IS NULL THEN 'inserted'
        WHEN (u.supplier_id, u.order_date, u.total_amount, u.ord_description, u.ord_status)
            IS DISTINCT FROM (s.supplier_id, s.order_date, s.total_amount, s.ord_description, s.ord_status)
            THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM latest u LEFT JOIN po_orders s ON s.order_ref = u.order_ref
UNION ALL
SELECT order_ref, supplier_id, order_date, total_amount, ord_description, ord_status, 'unchanged'
FROM po_orders ANTI JOIN latest USING (order_ref)
