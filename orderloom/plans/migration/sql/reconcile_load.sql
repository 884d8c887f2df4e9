-- uses: assessed_feed
SELECT
    row_kind,
    CASE WHEN reason IS NULL THEN 'loaded' WHEN reason = 'orphan' THEN 'orphan' ELSE 'rejected' END AS outcome,
    count(*) AS n_rows,
    sum(CASE row_kind WHEN 'header' THEN total_amount ELSE line_amount END)::DECIMAL(20, 0) AS amount_total,
    sum(CASE row_kind WHEN 'invoiced_line' THEN inv_amount END)::DECIMAL(20, 0) AS invoice_total
FROM assessed_feed
GROUP BY ALL
