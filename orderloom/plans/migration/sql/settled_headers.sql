-- uses: known_suppliers = load_suppliers, assessed_headers
SELECT * REPLACE (
    coalesce(
        reason,
        CASE WHEN row_number() OVER (PARTITION BY order_ref, reason ORDER BY src_row) > 1 THEN 'duplicate_key' END
    ) AS reason
)
FROM assessed_headers
