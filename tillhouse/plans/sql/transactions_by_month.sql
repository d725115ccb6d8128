-- uses: sales_star
SELECT year_month, count(DISTINCT transaction_id) AS transaction_count FROM sales_star GROUP BY 1
