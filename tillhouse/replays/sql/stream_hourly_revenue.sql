-- uses: silver_transactions
SELECT date_trunc('hour', transaction_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, sales_channel,
    count(*) AS line_count, sum(gross_amount)::BIGINT AS total_revenue, sum(quantity)::BIGINT AS total_quantity,
    sum(discount_amount)::BIGINT AS total_discount
FROM silver_transactions
WHERE transaction_timestamp IS NOT NULL
GROUP BY 1, 2
