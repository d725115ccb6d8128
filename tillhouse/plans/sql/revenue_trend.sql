-- uses: sales_star
SELECT date_trunc('month', transaction_date)::TIMESTAMP AT TIME ZONE 'UTC' AS month_start,
    sum(gross_amount)::BIGINT AS total_revenue
FROM sales_star
GROUP BY 1
