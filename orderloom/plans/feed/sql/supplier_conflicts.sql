-- uses: load_suppliers
WITH conflicts AS (
    SELECT
        supplier_name,
        count(*) AS n_variants,
        concat_ws(
            ',',
            CASE WHEN count(DISTINCT contact_name) > 1 THEN 'contact_name' END,
            CASE WHEN count(DISTINCT address) > 1 THEN 'address' END,
            CASE WHEN count(DISTINCT contact_number) > 1 THEN 'contact_number' END,
            CASE WHEN count(DISTINCT coalesce(email, '')) > 1 THEN 'email' END
        ) AS differing_fields
    FROM load_suppliers
    GROUP BY supplier_name
    HAVING count(*) > 1
)
SELECT c.*, count(h.src_row) AS n_headers, coalesce(sum(h.total_amount), 0)::DECIMAL(20, 0) AS blocked_total
FROM conflicts c
LEFT JOIN typed_feed h ON h.supplier_name = c.supplier_name AND h.row_kind = 'header'
GROUP BY ALL
