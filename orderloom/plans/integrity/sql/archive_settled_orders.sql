-- uses: order_actions
WITH RECURSIVE ties AS (
    SELECT inv_seq, inv_reference, order_ref FROM po_invoices JOIN po_orders ON order_ref = inv_reference[5:16]
    UNION
    SELECT inv_seq, inv_reference, order_ref
    FROM po_lines JOIN po_invoices USING (inv_seq, inv_reference) JOIN po_orders USING (order_ref)
),
links AS (SELECT DISTINCT x.order_ref AS a, y.order_ref AS b FROM ties x JOIN ties y USING (inv_seq, inv_reference)),
reach (order_ref, other) AS (
    SELECT order_ref, order_ref FROM po_orders
    UNION
    SELECT order_ref, b FROM reach JOIN links ON a = other
),
settled AS (
    SELECT order_ref FROM po_orders JOIN order_actions USING (order_ref)
    WHERE order_date < DATE '2017-01-01' AND upper(ord_status) = 'CLOSED' AND action = 'OK'
),
blockers AS (
    SELECT order_ref, min(other) FILTER (other NOT IN (SELECT order_ref FROM settled)) AS blocker
    FROM reach GROUP BY order_ref
)
SELECT
    order_ref, if(blocker IS NULL, 'archive', 'live') AS location,
    (SELECT count(*) FROM po_lines l WHERE l.order_ref = o.order_ref) AS n_lines,
    (SELECT count(*) FROM po_invoices WHERE inv_reference[5:16] = o.order_ref) AS n_invoices,
    if(order_ref IN (SELECT order_ref FROM settled), blocker, NULL) AS blocked_by
FROM blockers o
