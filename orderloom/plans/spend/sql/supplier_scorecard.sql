-- uses: order_actions
WITH ordering AS (
    SELECT
        supplier_id, supplier_name,
        count(order_ref) AS n_orders,
        coalesce(sum(total_amount), 0)::DECIMAL(20, 0) AS order_total,
        count(*) FILTER (action = 'To verify') AS n_to_verify,
        count(*) FILTER (action = 'To follow up') AS n_to_follow_up
    FROM po_suppliers LEFT JOIN po_orders USING (supplier_id) LEFT JOIN order_actions USING (order_ref)
    GROUP BY ALL
),
invoicing AS (
    SELECT
        supplier_id, count(*) AS n, count(inv_hold_reason) / count(*) AS hold_rate,
        list_sort(list(inv_date - order_date) FILTER (inv_date - order_date IS NOT NULL)) AS lags
    FROM po_invoices JOIN po_orders ON order_ref = inv_reference[5:16]
    GROUP BY supplier_id
)
SELECT
    ordering.*, coalesce(n, 0) AS n_invoices, hold_rate,
    lags[(len(lags) + 1) // 2]::INT AS median_lag, lags[(len(lags) * 9 + 9) // 10]::INT AS p90_lag
FROM ordering
LEFT JOIN invoicing USING (supplier_id)
