-- uses: order_feed = distinct_updates, typed_feed
WITH moments AS (
    SELECT supplier_name, changed_at, [supp_contact_name, supp_address, contact_number, supp_email] AS details
    FROM typed_feed
    WHERE supplier_reason IS NULL
    QUALIFY src_row = max(src_row) OVER (PARTITION BY supplier_name, changed_at)
),
starts AS (
    SELECT * FROM moments
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY supplier_name ORDER BY changed_at)
)
SELECT
    supplier_name, (row_number() OVER timeline)::INT AS version,
    details[1] AS contact_name, details[2] AS address, details[3] AS contact_number, details[4] AS email,
    changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to
FROM starts
WINDOW timeline AS (PARTITION BY supplier_name ORDER BY changed_at)
