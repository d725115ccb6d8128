-- The sales received before midyear, matched to the opportunities as they then stood.
-- uses: typed_sale_lines
WITH deals AS (
    SELECT * FROM crm_opportunities
    WHERE id IS NOT NULL AND received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC, delivery_no DESC) = 1
)
SELECT line.*, (transaction_timestamp AT TIME ZONE 'UTC')::DATE AS transaction_date,
    name, stagename AS stage_name, ownerid AS owner_id, amount, accountid AS customer_id
FROM typed_sale_lines AS line
LEFT JOIN deals ON match_name = upper(replace(trim(name, ' '), 'ß', 'SS'))
WHERE transaction_id IS NOT NULL AND line.received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
