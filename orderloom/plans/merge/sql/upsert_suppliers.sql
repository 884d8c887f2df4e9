-- uses: order_feed = distinct_updates, typed_feed
WITH latest AS (
    SELECT
        supplier_name, supp_contact_name AS contact_name, supp_address AS address, contact_number, supp_email AS email
    FROM typed_feed
    WHERE supplier_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY supplier_name ORDER BY changed_at DESC, src_row DESC) = 1
),
restated AS (
    SELECT
        supplier_id, u.*,
        CASE WHEN (u.contact_name, u.address, u.contact_number, u.email)
            IS DISTINCT FROM (s.contact_name, s.address, s.contact_number, s.email)
            THEN 'updated' ELSE 'unchanged' END AS change
    FROM latest u JOIN po_suppliers s USING (supplier_name)
    QUALIFY count(*) OVER (PARTITION BY supplier_name) = 1
)
SELECT * FROM restated
UNION ALL
SELECT supplier_id, supplier_name, contact_name, address, contact_number, email, 'unchanged'
FROM po_suppliers ANTI JOIN restated USING (supplier_id)
UNION ALL
SELECT
    (SELECT coalesce(max(supplier_id), 0) FROM po_suppliers) + row_number() OVER (ORDER BY supplier_name), *, 'inserted'
FROM latest ANTI JOIN po_suppliers USING (supplier_name)
