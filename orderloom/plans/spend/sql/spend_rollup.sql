WITH periods AS (
    SELECT supplier_id, total_amount, unnest([
        'all', coalesce(strftime(order_date, '%Y'), 'undated'), strftime(order_date, '%Y-%m'),
        strftime(order_date, '%Y-Q') || quarter(order_date)
    ]) AS period
    FROM po_orders
)
SELECT
    supplier_id, period, count(*) AS n_orders, sum(total_amount)::DECIMAL(20, 0) AS order_total,
    max(total_amount) AS largest_order
FROM (SELECT * FROM periods UNION ALL SELECT NULL, total_amount, period FROM periods)
WHERE period IS NOT NULL
GROUP BY ALL
