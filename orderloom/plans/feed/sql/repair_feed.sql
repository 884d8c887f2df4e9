-- uses: supplier_votes
WITH golden AS (
    SELECT
        name_key,
        first(value ORDER BY n DESC, value) FILTER (field = 'supplier_name') AS supplier_name,
        first(value ORDER BY n DESC, value) FILTER (field = 'contact_name') AS contact_name,
        first(value ORDER BY n DESC, value) FILTER (field = 'address') AS address,
        first(value ORDER BY n DESC, value) FILTER (field = 'contact_number') AS contact_number,
        first(value ORDER BY n DESC, value) FILTER (field = 'email') AS email
    FROM supplier_votes
    WHERE length(value) <= CASE field WHEN 'address' THEN 200 ELSE 50 END
    GROUP BY name_key
),
cells AS (
    SELECT
        src_row,
        unnest(['order_ref', 'supplier_name', 'supp_contact_name', 'supp_address', 'supp_contact_number', 'supp_email'])
            AS column_name,
        unnest([f.order_ref, f.supplier_name, f.supp_contact_name, f.supp_address, f.supp_contact_number, f.supp_email])
            AS old_value,
        unnest([f.order_ref, t.supplier_name, t.supp_contact_name, t.supp_address, t.contact_number, t.supp_email])
            AS as_loaded,
        unnest([
            translate(trim(f.order_ref, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            g.supplier_name, g.contact_name, g.address, g.contact_number, g.email
        ]) AS new_value
    FROM order_feed f
    JOIN typed_feed t USING (src_row)
    LEFT JOIN golden g ON name_key = regexp_replace(upper(trim(f.supplier_name, ' ')), ' +', ' ', 'g')
)
SELECT src_row, column_name, old_value, new_value
FROM cells
WHERE new_value IS NOT NULL AND new_value IS DISTINCT FROM as_loaded
