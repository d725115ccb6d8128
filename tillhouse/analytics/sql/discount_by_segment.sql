-- uses: matched_sale_lines, dim_product
SELECT product_segment, sales_channel, count(*) AS line_count,
    count(*) FILTER (discount_amount > 0) AS discounted_lines,
    sum(gross_amount)::BIGINT AS total_revenue, sum(discount_amount)::BIGINT AS total_discount,
    total_revenue - coalesce(total_discount, 0) AS net_revenue,
    coalesce(total_discount, 0) / nullif(total_revenue, 0) AS discount_rate
FROM matched_sale_lines
LEFT JOIN dim_product USING (product_id)
GROUP BY 1, 2
