WITH RECURSIVE billed AS (
    SELECT DISTINCT order_ref AS a, inv_reference[5:16] AS b
    FROM po_lines
    WHERE a <> b AND a IN (SELECT order_ref FROM po_orders) AND b IN (SELECT order_ref FROM po_orders)
),
links AS (SELECT a, b FROM billed UNION SELECT b, a FROM billed),
reach (origin, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT origin, b FROM reach JOIN links ON a = other
)
SELECT
    origin AS order_ref, min(other) AS group_ref, count(*) AS n_orders, count(DISTINCT supplier_id) AS n_suppliers,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 0) AS group_total
FROM reach
JOIN po_orders ON order_ref = other
GROUP BY origin
