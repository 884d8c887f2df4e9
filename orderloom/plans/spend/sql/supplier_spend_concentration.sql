SELECT
    supplier_id,
    spend,
    row_number() OVER ranking AS position,
    sum(spend) OVER ranking / sum(spend) OVER () AS cumulative_share,
    CASE
        WHEN (sum(spend) OVER ranking - spend) * 5 < sum(spend) OVER () * 4 THEN 'A'
        WHEN (sum(spend) OVER ranking - spend) * 20 < sum(spend) OVER () * 19 THEN 'B'
        ELSE 'C'
    END AS spend_class
FROM (SELECT supplier_id, sum(total_amount)::DECIMAL(20, 0) AS spend FROM po_orders GROUP BY supplier_id)
WHERE spend > 0
WINDOW ranking AS (ORDER BY spend DESC, supplier_id)
