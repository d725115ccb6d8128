-- uses: sales_star
SELECT brand, sum(gross_amount)::BIGINT AS total_revenue FROM sales_star GROUP BY 1
