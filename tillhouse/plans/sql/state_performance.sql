-- uses: sales_star
SELECT billing_state, sum(gross_amount)::BIGINT AS total_revenue, count(DISTINCT transaction_id) AS transaction_count,
    count(DISTINCT customer_id) AS unique_customers
FROM sales_star
GROUP BY 1
