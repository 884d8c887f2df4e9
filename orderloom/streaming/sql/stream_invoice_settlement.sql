WITH events AS (
    SELECT invoice_reference, changed_at, upper(invoice_status) AS status
    FROM feed_updates
    WHERE order_line_amount <> '' AND invoice_reference <> ''
),
pending AS (
    SELECT invoice_reference, min(changed_at) AS pending_at FROM events WHERE status = 'PENDING' GROUP BY ALL
),
settled AS (
    SELECT p.*, min(e.changed_at) AS paid_at
    FROM pending p
    LEFT JOIN events e ON e.invoice_reference = p.invoice_reference AND e.status = 'PAID' AND e.changed_at >= pending_at
    GROUP BY ALL
)
SELECT
    *,
    (epoch_us(paid_at) - epoch_us(pending_at)) // 1000000 AS seconds_to_pay,
    epoch_us(coalesce(paid_at, (SELECT max(changed_at) FROM feed_updates))) - epoch_us(pending_at)
        > 336 * 3600e6 AS overdue
FROM settled
