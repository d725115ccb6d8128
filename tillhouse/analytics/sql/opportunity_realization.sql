-- uses: matched_sale_lines
WITH sold AS (
    SELECT opportunity_id AS id, count(DISTINCT transaction_id) AS receipts, sum(gross_amount) AS gross,
        min(transaction_timestamp) AS first_sale_at, max(transaction_timestamp) AS last_sale_at
    FROM matched_sale_lines
    GROUP BY 1
)
SELECT id AS opportunity_id, stage_name, deal_size, amount,
    count(name) OVER (PARTITION BY upper(replace(trim(name, ' '), 'ß', 'SS'))) > 1 AS shared_name,
    coalesce(receipts, 0) AS transaction_count, coalesce(gross, 0)::BIGINT AS revenue, first_sale_at, last_sale_at,
    CASE WHEN amount > 0 THEN revenue / amount::DOUBLE END AS realized_share
FROM silver_opportunity
LEFT JOIN sold USING (id)
