WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS as_of FROM po_orders
),
spans AS (
    SELECT
        order_ref, line_amount, order_date, CASE WHEN i.inv_seq IS NULL THEN DATE 'infinity' ELSE inv_date END AS until
    FROM po_lines l
    JOIN po_orders USING (order_ref)
    LEFT JOIN po_invoices i ON i.inv_seq = l.inv_seq AND i.inv_reference = l.inv_reference
    WHERE upper(line_status) IS DISTINCT FROM 'CANCELLED'
)
SELECT
    as_of,
    count(order_ref) AS n_open_lines,
    count(DISTINCT order_ref) AS n_open_orders,
    coalesce(sum(line_amount), 0)::DECIMAL(20, 0) AS open_amount
FROM calendar
LEFT JOIN spans ON as_of >= order_date AND as_of < until
GROUP BY as_of
