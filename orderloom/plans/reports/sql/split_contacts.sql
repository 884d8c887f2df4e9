SELECT
    supplier_id,
    CASE length(a) WHEN 7 THEN a[:3] || '-' || a[4:] WHEN 8 THEN a[:4] || '-' || a[5:] ELSE ' ' END AS contact_no_1,
    CASE length(b) WHEN 7 THEN b[:3] || '-' || b[4:] WHEN 8 THEN b[:4] || '-' || b[5:] ELSE ' ' END AS contact_no_2,
    CASE length(a) WHEN 8 THEN a[:4] || '-' || a[4:] ELSE contact_no_1 END AS legacy_no_1,
    CASE length(b) WHEN 8 THEN b[:4] || '-' || b[4:] ELSE contact_no_2 END AS legacy_no_2
FROM (
    SELECT
        supplier_id, string_split(contact_number, ',') AS pieces, pieces[1] AS a, array_to_string(pieces[2:], '') AS b
    FROM po_suppliers
)
