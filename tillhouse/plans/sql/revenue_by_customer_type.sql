-- uses: sales_star
SELECT customer_type, sum(gross_amount)::BIGINT AS total_revenue FROM sales_star GROUP BY 1
