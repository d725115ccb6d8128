-- uses: sales_star
SELECT sum(gross_amount)::BIGINT AS total_revenue, sum(discount_amount)::BIGINT AS total_discount,
    count(DISTINCT transaction_id) AS transaction_count,
    sum(gross_amount) / count(DISTINCT transaction_id) AS avg_transaction_value,
    sum(quantity)::BIGINT AS total_quantity, count(DISTINCT customer_id) AS unique_customers
FROM sales_star
