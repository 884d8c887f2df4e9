-- uses: known_orders = load_orders, assessed_lines
SELECT
    *,
    CASE WHEN inv_reference IS NOT NULL
        THEN row_number() OVER (PARTITION BY inv_reference ORDER BY parent_ref, ord_line_seq) END AS inv_seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY parent_ref ORDER BY order_ref, src_row) AS ord_line_seq
    FROM assessed_lines
    WHERE reason IS NULL
)
