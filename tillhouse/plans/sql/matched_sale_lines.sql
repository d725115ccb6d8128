-- The sales fact, still with each line's origin and the id of its opportunity.
-- uses: typed_sale_lines, silver_opportunity
SELECT line.*, (transaction_timestamp AT TIME ZONE 'UTC')::DATE AS transaction_date,
    deal.id AS opportunity_id, deal.name, stage_name, owner_id, amount, account_id AS customer_id
FROM typed_sale_lines AS line
LEFT JOIN silver_opportunity AS deal ON match_name = upper(replace(trim(deal.name, ' '), 'ß', 'SS'))
WHERE transaction_id IS NOT NULL
