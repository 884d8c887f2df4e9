WITH small AS (
    SELECT * FROM po_orders
    WHERE order_date IS NOT NULL AND total_amount > 0 AND total_amount < 10000
        AND upper(ord_status) IS DISTINCT FROM 'CANCELLED'
),
stretches AS (
    SELECT d.supplier_id, min(o.order_date) AS starts, d.order_date AS ends
    FROM (SELECT DISTINCT supplier_id, order_date FROM small) d
    JOIN small o ON o.supplier_id = d.supplier_id AND o.order_date BETWEEN d.order_date - 2 AND d.order_date
    GROUP BY d.supplier_id, d.order_date
    HAVING sum(total_amount) >= 10000
),
marked AS (
    SELECT *, coalesce(starts > lag(ends) OVER (PARTITION BY supplier_id ORDER BY ends), true) AS opens FROM stretches
),
runs AS (
    SELECT supplier_id, min(starts) AS first_date, max(ends) AS last_date
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY supplier_id ORDER BY ends) AS run FROM marked)
    GROUP BY supplier_id, run
),
rates AS (
    SELECT supplier_id, count(*) / greatest(max(order_date) - min(order_date) + 1, 365) AS daily_rate
    FROM small GROUP BY supplier_id
),
listed AS (
    SELECT
        supplier_id, order_date, order_ref, total_amount, first_date, last_date, count(*) OVER run AS n_orders,
        (sum(total_amount) OVER run)::DECIMAL(20, 0) AS combined_total,
        daily_rate * greatest(last_date - first_date + 1, 3) AS expected_orders
    FROM small JOIN runs USING (supplier_id) JOIN rates USING (supplier_id)
    WHERE order_date BETWEEN first_date AND last_date
    WINDOW run AS (PARTITION BY supplier_id, first_date)
)
SELECT
    *,
    CASE WHEN n_orders > expected_orders THEN n_orders * ln(n_orders / expected_orders) - n_orders + expected_orders
        ELSE 0 END AS surprise
FROM listed
