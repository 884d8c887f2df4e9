-- uses: typed_feed
SELECT src_row, order_ref, row_kind FROM typed_feed
