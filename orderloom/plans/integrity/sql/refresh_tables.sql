WITH suppliers AS (
    SELECT *, CASE
        WHEN NOT valid THEN 'invalid'
        WHEN count(*) OVER (PARTITION BY valid, supplier_id) > 1 THEN 'duplicate'
        ELSE 'published' END AS outcome
    FROM (
        SELECT *, (
            supplier_id IS NOT NULL AND length(supplier_name) BETWEEN 1 AND 50 AND length(contact_name) BETWEEN 1 AND 50
            AND length(address) BETWEEN 1 AND 200 AND length(contact_number) BETWEEN 1 AND 50
            AND length(concat(email)) <= 50
        ) IS TRUE AS valid
        FROM draft_suppliers
    )
),
purchase_orders AS (
    SELECT *, CASE
        WHEN NOT valid THEN 'invalid'
        WHEN count(*) OVER (PARTITION BY valid, order_ref) > 1 THEN 'duplicate'
        WHEN supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE outcome = 'published') THEN 'orphan'
        ELSE 'published' END AS outcome
    FROM (
        SELECT *, (
            length(order_ref) BETWEEN 1 AND 12 AND supplier_id IS NOT NULL AND abs(coalesce(total_amount, 0)) < 1e10
            AND length(concat(ord_description)) <= 200 AND length(concat(ord_status)) <= 10
        ) IS TRUE AS valid
        FROM draft_orders
    )
),
invoices AS (
    SELECT *, CASE
        WHEN NOT valid THEN 'invalid'
        WHEN count(*) OVER (PARTITION BY valid, inv_seq, inv_reference) > 1 THEN 'duplicate'
        ELSE 'published' END AS outcome
    FROM (
        SELECT *, (
            inv_seq IS NOT NULL AND length(inv_reference) BETWEEN 1 AND 16 AND abs(coalesce(inv_amount, 0)) < 1e10
            AND length(concat(inv_status)) <= 10 AND length(concat(inv_hold_reason)) <= 100
            AND length(concat(inv_description)) <= 200
        ) IS TRUE AS valid
        FROM draft_invoices
    )
),
lines AS (
    SELECT *, CASE
        WHEN NOT valid THEN 'invalid'
        WHEN count(*) OVER (PARTITION BY valid, ord_line_seq, order_ref, order_ref_line_id) > 1 THEN 'duplicate'
        WHEN order_ref NOT IN (SELECT order_ref FROM purchase_orders WHERE outcome = 'published') THEN 'orphan'
        WHEN inv_seq IS NOT NULL AND inv_reference <> '' AND inv_seq || '|' || inv_reference
            NOT IN (SELECT inv_seq || '|' || inv_reference FROM invoices WHERE outcome = 'published') THEN 'orphan'
        ELSE 'published' END AS outcome
    FROM (
        SELECT *, (
            ord_line_seq IS NOT NULL AND length(order_ref) BETWEEN 1 AND 12 AND order_ref_line_id IS NOT NULL
            AND length(concat(line_description)) <= 200 AND length(concat(line_status)) <= 10
            AND abs(coalesce(line_amount, 0)) < 1e10 AND length(concat(inv_reference)) <= 16
        ) IS TRUE AS valid
        FROM draft_lines
    )
)
SELECT table_name, outcome, count(*) AS n_rows, sum(amount)::DECIMAL(38, 0) AS amount_total
FROM (
    SELECT 'suppliers' AS table_name, outcome, NULL AS amount FROM suppliers
    UNION ALL SELECT 'orders', outcome, total_amount FROM purchase_orders
    UNION ALL SELECT 'order_lines', outcome, line_amount FROM lines
    UNION ALL SELECT 'invoices', outcome, inv_amount FROM invoices
)
GROUP BY ALL
