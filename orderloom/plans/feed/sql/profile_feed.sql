WITH kinds AS (
    SELECT CASE WHEN order_line_amount <> '' THEN 'line' ELSE 'header' END AS row_kind, * EXCLUDE src_row
    FROM order_feed
),
counted AS (
    SELECT row_kind, column_name, value, count(*) AS n
    FROM kinds UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_kind)))
    GROUP BY ALL
)
SELECT
    row_kind,
    column_name,
    sum(n)::BIGINT AS n_rows,
    coalesce(max(n) FILTER (value IS NULL), 0) AS n_null,
    coalesce(max(n) FILTER (value = ''), 0) AS n_empty,
    count(*) FILTER (value <> '') AS n_distinct,
    (max(length(value)) FILTER (value <> ''))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
    coalesce(max(n) FILTER (value <> ''), 0) AS top_count
FROM counted
GROUP BY ALL
