-- uses: sales_star
SELECT billing_country, sum(gross_amount)::BIGINT AS total_revenue FROM sales_star GROUP BY 1
