-- uses: assessed_feed
SELECT src_row, target, order_ref, reason, reason <> 'orphan' AS fatal
FROM (
    SELECT src_row, 'suppliers' AS target, order_ref, supplier_reason AS reason FROM assessed_feed
    UNION ALL
    SELECT src_row, CASE row_kind WHEN 'header' THEN 'orders' ELSE 'order_lines' END, order_ref, reason
    FROM assessed_feed
)
WHERE reason IS NOT NULL
