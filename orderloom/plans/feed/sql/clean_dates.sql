-- uses: typed_feed
SELECT src_row, order_day AS order_date, inv_date AS invoice_date FROM typed_feed
