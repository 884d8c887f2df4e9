WITH events AS (
    SELECT DISTINCT
        order_ref[1:12] AS order_ref, changed_at, update_id,
        CASE
            WHEN coalesce(order_line_amount, '') = '' THEN 'header'
            WHEN coalesce(invoice_reference, '') = '' THEN 'line'
            WHEN upper(invoice_status) = 'PAID' THEN 'paid'
            WHEN invoice_hold_reason <> '' THEN 'held'
            ELSE 'invoiced'
        END AS activity
    FROM feed_updates
    WHERE feed_updates.order_ref <> ''
),
paths AS (
    SELECT
        string_agg(activity, '>' ORDER BY changed_at, update_id) FILTER (activity IS DISTINCT FROM before) AS path,
        count(*) AS n_updates, (epoch_us(max(changed_at)) - epoch_us(min(changed_at))) // 1000000 AS seconds
    FROM (SELECT *, lag(activity) OVER (PARTITION BY order_ref ORDER BY changed_at, update_id) AS before FROM events)
    GROUP BY order_ref
)
SELECT
    path, count(*) AS n_orders, sum(n_updates)::BIGINT AS n_updates, count(*) / (SELECT count(*) FROM paths) AS share,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM paths
GROUP BY path
