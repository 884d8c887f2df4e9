WITH RECURSIVE identifiers AS (
    SELECT supplier_id, 'name' AS kind, regexp_replace(upper(supplier_name), '[^\pL\pN]', '', 'g') AS value
    FROM po_suppliers
    UNION SELECT supplier_id, 'email', lower(trim(email, ' ')) FROM po_suppliers
    UNION SELECT supplier_id, 'phone', unnest(string_split(contact_number, ',')) FROM po_suppliers
),
links AS (
    SELECT DISTINCT x.supplier_id AS a, y.supplier_id AS b
    FROM identifiers x JOIN identifiers y USING (kind, value)
    WHERE length(value) >= CASE kind WHEN 'phone' THEN 7 ELSE 1 END
),
reach (supplier_id, other) AS (
    SELECT supplier_id, supplier_id FROM po_suppliers
    UNION
    SELECT supplier_id, b FROM reach JOIN links ON a = other
)
SELECT
    r.supplier_id, min(other) AS group_id, count(*) AS group_size,
    coalesce(sum(spend), 0)::DECIMAL(20, 0) AS group_total
FROM reach r
LEFT JOIN (SELECT supplier_id, sum(total_amount) AS spend FROM po_orders GROUP BY ALL) s ON s.supplier_id = other
GROUP BY r.supplier_id
