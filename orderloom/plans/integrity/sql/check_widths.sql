-- uses: draft_cells
SELECT table_name, 'width:' || name AS rule, row_key, length(value)::INT AS width
FROM draft_cells
WHERE length(value) > CASE
    WHEN name IN ('supplier_name', 'contact_name', 'contact_number', 'email') THEN 50
    WHEN name = 'address' OR name LIKE '%description' THEN 200
    WHEN name LIKE '%status' OR name LIKE '%amount' THEN 10
    WHEN name = 'inv_hold_reason' THEN 100
    WHEN name = 'order_ref' THEN 12
    WHEN name = 'inv_reference' THEN 16
END
