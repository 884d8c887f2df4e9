-- uses: typed_feed
WITH named AS (
    SELECT
        regexp_replace(upper(trim(supplier_name, ' ')), ' +', ' ', 'g') AS name_key,
        supplier_name, supp_contact_name AS contact_name, supp_address AS address, contact_number, supp_email AS email
    FROM typed_feed
    WHERE name_key <> ''
)
SELECT name_key, field, value, count(*) AS n
FROM named UNPIVOT (value FOR field IN (supplier_name, contact_name, address, contact_number, email))
GROUP BY ALL
