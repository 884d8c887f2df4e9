-- uses: order_feed = distinct_updates, typed_feed
SELECT
    to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_updates,
    count(*) FILTER (row_kind = 'header') AS n_headers,
    count(*) FILTER (any_invalid) AS n_bad_amounts,
    count(*) FILTER (any_unreadable) AS n_bad_dates,
    count(*) FILTER (delay > 3600) AS n_late,
    max(delay) AS max_delay_seconds
FROM (SELECT *, floor((epoch_us(received_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS delay FROM typed_feed)
GROUP BY hour_start
