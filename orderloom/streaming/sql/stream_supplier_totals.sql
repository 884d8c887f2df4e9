-- uses: order_feed = distinct_updates, typed_feed
SELECT
    supplier_name, date_trunc('month', order_day)::DATE AS month_start, count(*) AS n_orders,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 0) AS order_total
FROM (
    SELECT * FROM typed_feed
    WHERE row_kind = 'header' AND length(order_ref) <= 12
    QUALIFY row_number() OVER (PARTITION BY order_ref ORDER BY changed_at DESC, src_row DESC) = 1
)
GROUP BY ALL
