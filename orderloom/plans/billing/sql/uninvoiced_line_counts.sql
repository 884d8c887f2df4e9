SELECT order_ref, count(*) AS n_lines, count(*) - count(inv_reference) AS n_uninvoiced FROM po_lines GROUP BY order_ref
