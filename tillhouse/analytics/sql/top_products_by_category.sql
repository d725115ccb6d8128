-- uses: matched_sale_lines, dim_product
SELECT category AS product_category,
    row_number() OVER (PARTITION BY category ORDER BY sum(gross_amount) DESC, product_id)::INT AS revenue_rank,
    product_id, product_name, brand, sum(gross_amount)::BIGINT AS total_revenue, sum(quantity)::BIGINT AS total_quantity
FROM matched_sale_lines
JOIN dim_product USING (product_id)
GROUP BY category, product_id, product_name, brand
HAVING sum(gross_amount) IS NOT NULL
QUALIFY revenue_rank <= 10
