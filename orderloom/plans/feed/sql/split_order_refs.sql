-- uses: typed_feed
SELECT
    src_row,
    parent_ref,
    CASE WHEN regexp_full_match(right(parent_ref, 10), '\d{10}') THEN right(parent_ref, 10)::BIGINT END AS order_no,
    line_id,
    row_kind <> 'header' AND line_id IS NULL AS line_id_invalid
FROM typed_feed
