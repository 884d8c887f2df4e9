-- Leaving out the fatal rows creates no new ones; it only orphans the lines of the headers left out.
-- uses: assessed_feed
WITH kept AS (
    SELECT * FROM assessed_feed WHERE supplier_reason IS NULL AND coalesce(reason, 'orphan') = 'orphan'
),
lines AS (
    SELECT * FROM kept
    WHERE row_kind <> 'header' AND parent_ref IN (SELECT order_ref FROM kept WHERE row_kind = 'header')
),
totals (outcome, table_name, n_rows, amount) AS (
    SELECT 'refused', 'suppliers', count(*), NULL FROM po_suppliers
    UNION ALL SELECT 'refused', 'orders', count(*), sum(total_amount) FROM po_orders
    UNION ALL SELECT 'refused', 'order_lines', count(*), sum(line_amount) FROM po_lines
    UNION ALL SELECT 'refused', 'invoices', count(*), sum(inv_amount) FROM po_invoices
    UNION ALL
    SELECT 'published', 'suppliers', count(*), NULL
    FROM (SELECT DISTINCT supplier_name, supp_contact_name, supp_address, contact_number, supp_email FROM kept)
    UNION ALL SELECT 'published', 'orders', count(*), sum(total_amount) FROM kept WHERE row_kind = 'header'
    UNION ALL SELECT 'published', 'order_lines', count(*), sum(line_amount) FROM lines
    UNION ALL SELECT 'published', 'invoices', count(*), sum(inv_amount) FROM lines WHERE row_kind = 'invoiced_line'
),
attempts (attempt, n_fatal) AS (
    SELECT 1, (SELECT count(*) FROM assessed_feed) - (SELECT count(*) FROM kept) UNION ALL SELECT 2, 0
)
SELECT attempt, table_name, outcome, n_fatal, n_rows, amount::DECIMAL(20, 0) AS amount_total
FROM attempts
JOIN totals ON outcome = CASE WHEN n_fatal > 0 THEN 'refused' ELSE 'published' END
