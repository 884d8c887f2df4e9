-- uses: typed_feed
SELECT
    src_row, inv_reference, nullif(inv_reference[5:], '') AS inv_order_ref, inv_ref_pay,
    pay_invalid AS inv_ref_pay_invalid
FROM typed_feed
WHERE invoice_reference IS NOT NULL
