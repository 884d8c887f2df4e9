-- Every feed row with empty text as null, and next to it everything that can be read from it.
WITH nulled AS (
    SELECT COLUMNS('^(src_row|changed_at|received_at)$'), nullif(COLUMNS('^(order|supp|invoice).*'), '') AS '\0'
    FROM order_feed
),
amounts AS (
    SELECT
        text,
        translate(upper(text), 'SOI,', '501') AS repaired,
        CASE WHEN regexp_full_match(repaired, ' *[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)? *')
            THEN TRY_CAST(round(TRY_CAST(trim(repaired, ' ') AS DECIMAL(38, 20))) AS DECIMAL(10, 0))
        END AS amount,
        amount IS NULL AND repaired <> '' AS invalid
    FROM (SELECT DISTINCT unnest([order_total_amount, order_line_amount, invoice_amount]) AS text FROM nulled)
),
dates AS (
    SELECT
        text,
        CASE WHEN regexp_full_match(text, ' *\d\d?[[:punct:] ](\d\d?|[A-Za-z]+)[[:punct:] ]\d{4} *')
                AND NOT contains(text, '0000')
            THEN try_strptime(
                regexp_replace(trim(text, ' '), '[[:punct:] ]', '-', 'g'), ['%d-%m-%Y', '%d-%b-%Y', '%d-%B-%Y']
            )::DATE
        END AS day
    FROM (SELECT DISTINCT unnest([order_date, invoice_date]) AS text FROM nulled)
)
SELECT
    f.*,
    CASE WHEN order_line_amount IS NULL THEN 'header' WHEN invoice_reference IS NULL THEN 'line'
        ELSE 'invoiced_line' END AS row_kind,
    nullif(translate(upper(supp_contact_number), 'OSI .', '051'), '') AS contact_number,
    t.amount AS total_amount, coalesce(t.invalid, false) AS total_invalid,
    l.amount AS line_amount, coalesce(l.invalid, false) AS line_invalid,
    i.amount AS inv_amount, coalesce(i.invalid, false) AS inv_invalid,
    total_invalid OR line_invalid OR inv_invalid AS any_invalid,
    od.day AS order_day,
    id.day AS inv_date,
    (order_date IS NOT NULL AND od.day IS NULL) OR (invoice_date IS NOT NULL AND id.day IS NULL) AS any_unreadable,
    order_ref[:12] AS parent_ref,
    CASE WHEN row_kind <> 'header' AND regexp_full_match(order_ref[13:], '-\d{1,9}')
        THEN order_ref[14:]::BIGINT END AS line_id,
    invoice_reference[:16] AS inv_reference,
    CASE WHEN regexp_full_match(invoice_reference[17:], '\.\d{1,9}')
        THEN invoice_reference[18:]::BIGINT END AS inv_ref_pay,
    inv_ref_pay IS NULL AND invoice_reference[17:] NOT IN ('', '.') AS pay_invalid,
    CASE
        WHEN supplier_name IS NULL OR supp_contact_name IS NULL OR supp_address IS NULL OR contact_number IS NULL
            THEN 'missing_value'
        WHEN length(supp_address) > 200 OR length(supp_email) > 50
            OR greatest(length(supplier_name), length(supp_contact_name), length(contact_number)) > 50
            THEN 'too_long'
    END AS supplier_reason
FROM nulled f
LEFT JOIN amounts t ON t.text = f.order_total_amount
LEFT JOIN amounts l ON l.text = f.order_line_amount
LEFT JOIN amounts i ON i.text = f.invoice_amount
LEFT JOIN dates od ON od.text = f.order_date
LEFT JOIN dates id ON id.text = f.invoice_date
