WITH RECURSIVE named AS (
    SELECT *, regexp_replace(upper(supplier_name), '[^\pL\pN]', '', 'g') AS name FROM po_suppliers WHERE name <> ''
),
contacts AS (
    SELECT supplier_id, name, shared, min(supplier_id) OVER (PARTITION BY name, shared) = supplier_id AS is_first
    FROM (
        SELECT supplier_id, name, 'email:' || lower(trim(email, ' ')) AS shared FROM named WHERE trim(email, ' ') <> ''
        UNION
        SELECT supplier_id, name, 'phone:' || phone
        FROM named, unnest(string_split(contact_number, ',')) AS phones (phone) WHERE length(phone) >= 7
    )
),
links AS (
    SELECT
        x.supplier_id AS a, y.supplier_id AS b, shared,
        -- Each distinct letter becomes one byte, because levenshtein counts bytes.
        array_to_string(list_distinct(string_split(x.name || y.name, '')), '') AS letters,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes,
        levenshtein(translate(x.name, letters, bytes), translate(y.name, letters, bytes))::INT AS name_distance
    FROM contacts x JOIN contacts y USING (shared)
    WHERE a <> b AND name_distance <= 2
        AND CASE WHEN x.name = y.name THEN x.is_first OR y.is_first ELSE x.is_first AND y.is_first END
),
reach (supplier_id, other) AS (
    SELECT supplier_id, supplier_id FROM po_suppliers
    UNION
    SELECT supplier_id, b FROM reach JOIN links ON a = other
),
firms AS (SELECT supplier_id, min(other) AS firm FROM reach GROUP BY supplier_id),
evidence AS (SELECT DISTINCT ON (a) * FROM links ORDER BY a, b, name_distance, shared)
SELECT
    s.supplier_id, supplier_name, nullif(f.firm, s.supplier_id) AS merged_into, b AS matched_with, name_distance, shared,
    (SELECT count(*) FROM po_orders JOIN firms USING (supplier_id) WHERE firms.firm = s.supplier_id) AS n_orders
FROM po_suppliers s
JOIN firms f USING (supplier_id)
LEFT JOIN evidence ON a = s.supplier_id AND f.firm <> s.supplier_id
