WITH dated AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM po_orders WHERE order_date IS NOT NULL
),
calendar AS (
    SELECT
        supplier_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated
    GROUP BY supplier_id
),
months AS (
    SELECT
        supplier_id, month_start, count(order_ref) AS n_orders,
        coalesce(sum(total_amount), 0)::DECIMAL(20, 0) AS amount
    FROM calendar LEFT JOIN dated USING (supplier_id, month_start)
    GROUP BY ALL
)
SELECT
    *,
    (amount - lag(amount) OVER series)::DECIMAL(20, 0) AS amount_change,
    (amount + lag(amount, 1, 0) OVER series + lag(amount, 2, 0) OVER series)::DECIMAL(20, 0) AS trailing_3m,
    (sum(amount) OVER (PARTITION BY supplier_id, year(month_start) ORDER BY month_start))::DECIMAL(20, 0)
        AS year_to_date
FROM months
WINDOW series AS (PARTITION BY supplier_id ORDER BY month_start)
