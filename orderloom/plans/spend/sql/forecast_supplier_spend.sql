WITH dated AS (
    SELECT supplier_id, total_amount, date_diff('month', DATE '2000-01-01', order_date) AS month
    FROM po_orders
    WHERE order_date IS NOT NULL
),
calendar AS (
    SELECT supplier_id, unnest((SELECT generate_series(min(month), max(month)) FROM dated)) AS month
    FROM (SELECT DISTINCT supplier_id FROM dated)
),
fitted AS (
    SELECT
        supplier_id, max(month) AS last_month, avg(month) AS mean_month, avg(spend) AS mean_spend,
        CASE WHEN count(*) > 1 THEN regr_slope(spend, month) ELSE 0 END AS slope
    FROM (
        SELECT supplier_id, month, coalesce(sum(total_amount), 0) AS spend
        FROM calendar LEFT JOIN dated USING (supplier_id, month)
        GROUP BY ALL
    )
    GROUP BY supplier_id
)
SELECT
    supplier_id, (DATE '2000-01-01' + to_months(month::INT))::DATE AS month_start, slope,
    greatest(mean_spend + slope * (month - mean_month), 0) AS forecast
FROM (SELECT *, last_month + unnest([1, 2, 3]) AS month FROM fitted)
