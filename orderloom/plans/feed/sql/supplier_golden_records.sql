-- uses: supplier_votes
SELECT
    name_key,
    (sum(n) FILTER (field = 'supplier_name'))::BIGINT AS n_rows,
    first(value ORDER BY n DESC, value) FILTER (field = 'supplier_name') AS supplier_name,
    first(value ORDER BY n DESC, value) FILTER (field = 'contact_name') AS contact_name,
    first(value ORDER BY n DESC, value) FILTER (field = 'address') AS address,
    first(value ORDER BY n DESC, value) FILTER (field = 'contact_number') AS contact_number,
    first(value ORDER BY n DESC, value) FILTER (field = 'email') AS email
FROM supplier_votes
GROUP BY name_key
