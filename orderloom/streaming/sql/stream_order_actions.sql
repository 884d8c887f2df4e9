WITH lines AS (
    SELECT * FROM feed_updates
    WHERE order_line_amount <> '' AND order_ref <> ''
    QUALIFY row_number() OVER (PARTITION BY order_ref ORDER BY changed_at DESC, update_id DESC) = 1
),
own AS (
    SELECT
        order_ref[:12] AS parent, count(*) AS n_lines, count(*) FILTER (concat(invoice_reference) = '') AS n_uninvoiced
    FROM lines
    GROUP BY parent
),
named AS (
    SELECT invoice_reference[5:16] AS parent, count(*) AS n
    FROM lines WHERE upper(invoice_status) = 'PENDING' GROUP BY parent
)
SELECT
    parent AS order_ref, n_lines, n_uninvoiced, coalesce(n, 0) AS n_pending,
    CASE WHEN n_uninvoiced > 0 THEN 'To verify' WHEN n > 0 THEN 'To follow up' ELSE 'OK' END AS action
FROM own
LEFT JOIN named USING (parent)
