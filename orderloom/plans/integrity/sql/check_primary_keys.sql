SELECT table_name, 'primary_key' AS rule, row_key, count(*) AS n_rows
FROM (
    SELECT 'suppliers' AS table_name, supplier_id::VARCHAR AS row_key FROM draft_suppliers
    UNION ALL SELECT 'orders', nullif(order_ref, '') FROM draft_orders
    UNION ALL SELECT 'order_lines', ord_line_seq || '|' || nullif(order_ref, '') || '|' || order_ref_line_id
    FROM draft_lines
    UNION ALL SELECT 'invoices', inv_seq || '|' || nullif(inv_reference, '') FROM draft_invoices
)
WHERE row_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
