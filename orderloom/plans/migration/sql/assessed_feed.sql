-- uses: known_orders = load_orders, assessed_lines
SELECT * FROM settled_headers UNION ALL BY NAME SELECT * FROM assessed_lines
