SELECT lower(trim(order_description, ' ')) AS description, count(*) AS n_lines
FROM order_feed
WHERE order_line_amount <> '' AND description <> ''
GROUP BY description
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
