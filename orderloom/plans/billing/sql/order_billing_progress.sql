WITH days AS (
    SELECT order_ref, total_amount, inv_date, sum(coalesce(inv_amount, 0))::DECIMAL(20, 0) AS day_amount
    FROM po_invoices JOIN po_orders ON order_ref = inv_reference[5:16]
    WHERE inv_date IS NOT NULL
    GROUP BY ALL
),
progress AS (
    SELECT
        order_ref, inv_date, day_amount,
        (sum(day_amount) OVER (PARTITION BY order_ref ORDER BY inv_date))::DECIMAL(20, 0) AS billed_to_date,
        (total_amount - billed_to_date)::DECIMAL(20, 0) AS remaining
    FROM days
)
SELECT *, (inv_date = min(inv_date) FILTER (remaining < 0) OVER (PARTITION BY order_ref)) IS TRUE AS first_overrun
FROM progress
