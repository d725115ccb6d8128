-- uses: matched_sale_lines, bronze_account, dim_customer
SELECT CASE WHEN NOT isdeleted THEN billingstate END AS state_at_sale, customer_state AS current_state,
    sum(gross_amount)::BIGINT AS total_revenue, count(DISTINCT transaction_id) AS transaction_count,
    count(DISTINCT customer_id) AS unique_customers
FROM matched_sale_lines
LEFT JOIN dim_customer USING (customer_id)
ASOF LEFT JOIN bronze_account ON id = customer_id AND transaction_timestamp >= start_at
GROUP BY 1, 2
