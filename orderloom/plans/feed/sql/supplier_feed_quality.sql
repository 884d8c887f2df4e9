-- uses: typed_feed
SELECT
    supplier_name,
    count(*) AS n_rows,
    count(*) FILTER (amount_typo) AS n_amount_typos,
    count(*) FILTER (any_invalid) AS n_bad_amounts,
    count(*) FILTER (any_unreadable) AS n_bad_dates,
    count(*) FILTER (phone_typo) AS n_phone_typos,
    count(*) FILTER ((amount_typo OR any_invalid OR any_unreadable OR phone_typo) IS NOT TRUE) / count(*) AS clean_share
FROM (
    SELECT
        *,
        (regexp_matches(order_total_amount, '[SOIsoi]') AND NOT total_invalid)
            OR (regexp_matches(order_line_amount, '[SOIsoi]') AND NOT line_invalid)
            OR (regexp_matches(invoice_amount, '[SOIsoi]') AND NOT inv_invalid) AS amount_typo,
        regexp_matches(supp_contact_number, '[SOIsoi]') AS phone_typo
    FROM typed_feed
)
GROUP BY supplier_name
