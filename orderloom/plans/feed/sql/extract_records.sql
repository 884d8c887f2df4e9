-- uses: read_feed_csv
SELECT line_no AS src_row, * EXCLUDE (line_no, file_name, well_formed) FROM read_feed_csv WHERE well_formed
