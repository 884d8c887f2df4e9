-- The headers of typed_feed with their reason for rejection, repeats aside, given known_suppliers.
SELECT
    h.*,
    s.supplier_id,
    CASE
        WHEN order_ref IS NULL THEN 'missing_value'
        WHEN length(order_ref) > 12 OR length(order_description) > 200 OR length(order_status) > 10 THEN 'too_long'
        WHEN total_invalid THEN 'bad_amount'
        WHEN s.n IS NULL THEN 'unknown_supplier'
        WHEN s.n > 1 THEN 'ambiguous_supplier'
    END AS reason
FROM typed_feed h
LEFT JOIN (SELECT supplier_name, count(*) AS n, min(supplier_id) AS supplier_id FROM known_suppliers GROUP BY ALL) s
    USING (supplier_name)
WHERE row_kind = 'header'
