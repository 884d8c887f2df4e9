SELECT min(src_row) AS src_row, max(src_row) AS last_src_row, any_value(nullif(order_ref, '')) AS order_ref,
    count(*) AS n_copies
FROM (
    SELECT src_row, order_ref, list_transform([*COLUMNS(* EXCLUDE src_row)], lambda x: coalesce(x, '')) AS content
    FROM order_feed
)
GROUP BY content
