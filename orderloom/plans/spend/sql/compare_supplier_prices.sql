WITH lines AS (
    SELECT
        supplier_id, line_amount,
        regexp_extract(lower(trim(line_description, ' ')), '(?s)^([0-9]{1,9}) x (.*)$', ['quantity', 'item']) AS part
    FROM po_lines JOIN po_orders USING (order_ref)
    WHERE line_amount > 0
),
offers AS (
    SELECT
        part.item AS item, supplier_id, count(*) AS n_lines, sum(part.quantity::BIGINT)::BIGINT AS quantity,
        sum(line_amount)::DECIMAL(20, 0) AS spend, spend::DOUBLE / quantity AS unit_price
    FROM lines
    WHERE try_cast(part.quantity AS BIGINT) > 0
    GROUP BY 1, 2
),
compared AS (
    SELECT *, count(*) OVER same AS n_suppliers, quantile_disc(unit_price, 0.5) OVER same AS going_price
    FROM offers
    WINDOW same AS (PARTITION BY item)
)
SELECT *, quantity * greatest(unit_price - going_price, 0) AS saving FROM compared
