-- uses: typed_feed
SELECT src_row, contact_number FROM typed_feed
