-- uses: sales_star
SELECT payment_mode, sum(gross_amount)::BIGINT AS total_revenue FROM sales_star GROUP BY 1
