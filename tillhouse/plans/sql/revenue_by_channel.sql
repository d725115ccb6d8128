-- uses: sales_star
SELECT sales_channel, sum(gross_amount)::BIGINT AS total_revenue FROM sales_star GROUP BY 1
