-- uses: typed_feed
SELECT
    row_number() OVER (ORDER BY supplier_name, contact_name, address, contact_number, email NULLS LAST) AS supplier_id,
    *
FROM (
    SELECT DISTINCT
        supplier_name, supp_contact_name AS contact_name, supp_address AS address, contact_number, supp_email AS email
    FROM typed_feed
    WHERE supplier_reason IS NULL
)
