-- uses: sales_star
SELECT product_category, sum(gross_amount)::BIGINT AS total_revenue FROM sales_star GROUP BY 1
