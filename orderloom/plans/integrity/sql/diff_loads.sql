WITH suppliers AS (SELECT 'stored' AS side, * FROM po_suppliers UNION ALL SELECT 'draft', * FROM draft_suppliers),
purchase_orders AS (SELECT 'stored' AS side, * FROM po_orders UNION ALL SELECT 'draft', * FROM draft_orders),
lines AS (SELECT 'stored' AS side, * FROM po_lines UNION ALL SELECT 'draft', * FROM draft_lines),
invoices AS (SELECT 'stored' AS side, * FROM po_invoices UNION ALL SELECT 'draft', * FROM draft_invoices),
versions (side, table_name, row_key, names, cells) AS (
    SELECT side, 'suppliers', supplier_id::VARCHAR,
        ['supplier_name', 'contact_name', 'address', 'contact_number', 'email'],
        [supplier_name, contact_name, address, contact_number, email]
    FROM suppliers
    UNION
    SELECT side, 'orders', nullif(order_ref, ''),
        ['supplier_id', 'order_date', 'total_amount', 'ord_description', 'ord_status'],
        [supplier_id::VARCHAR, order_date::VARCHAR, total_amount::VARCHAR, ord_description, ord_status]
    FROM purchase_orders
    UNION
    SELECT side, 'order_lines', ord_line_seq || '|' || nullif(order_ref, '') || '|' || order_ref_line_id,
        ['line_description', 'line_status', 'line_amount', 'inv_seq', 'inv_reference'],
        [line_description, line_status, line_amount::VARCHAR, inv_seq::VARCHAR, inv_reference]
    FROM lines
    UNION
    SELECT side, 'invoices', inv_seq || '|' || nullif(inv_reference, ''),
        ['inv_ref_pay', 'inv_date', 'inv_status', 'inv_hold_reason', 'inv_amount', 'inv_description'],
        [inv_ref_pay::VARCHAR, inv_date::VARCHAR, inv_status, inv_hold_reason, inv_amount::VARCHAR, inv_description]
    FROM invoices
),
compared AS (
    SELECT
        table_name, row_key, names,
        count(*) FILTER (side = 'draft') AS n_drafts,
        any_value(cells) FILTER (side = 'stored') AS stored,
        any_value(cells) FILTER (side = 'draft') AS drafted
    FROM versions
    WHERE row_key IS NOT NULL
    GROUP BY ALL
)
SELECT
    table_name,
    row_key,
    CASE WHEN n_drafts > 1 THEN 'conflict' WHEN stored IS NULL THEN 'added' WHEN drafted IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    CASE change WHEN 'changed'
        THEN array_to_string(list_filter(names, lambda name, i: stored[i] IS DISTINCT FROM drafted[i]), ',')
    END AS changed_columns
FROM compared
WHERE n_drafts > 1 OR stored IS DISTINCT FROM drafted
