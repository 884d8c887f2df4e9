SELECT
    order_ref,
    total_amount,
    row_number() OVER (ORDER BY total_amount DESC NULLS FIRST, order_ref) AS position,
    CASE WHEN total_amount IS NOT NULL THEN dense_rank() OVER (ORDER BY total_amount DESC NULLS LAST) END AS amount_rank
FROM po_orders
