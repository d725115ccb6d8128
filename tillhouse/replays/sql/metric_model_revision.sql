-- uses: dashboard_refresh, sales_star, matched_sale_lines, dim_product
WITH net AS (
    SELECT report, member, sum(gross_amount - coalesce(discount_amount, 0))::BIGINT AS revenue
    FROM sales_star, LATERAL (VALUES
        ('kpi_totals', NULL), ('revenue_trend', year_month || '-01'), ('revenue_by_channel', sales_channel),
        ('revenue_by_brand', brand), ('revenue_by_customer_type', customer_type),
        ('revenue_by_payment_mode', payment_mode), ('state_performance', billing_state),
        ('revenue_by_industry', industry), ('revenue_by_country', billing_country)
    ) AS tile (report, member)
    GROUP BY report, member
)
SELECT 1 AS model_version, * FROM dashboard_refresh
UNION ALL BY NAME
SELECT 2 AS model_version, tile.* REPLACE (revenue AS total_revenue)
FROM dashboard_refresh AS tile
LEFT JOIN net ON net.report = tile.report AND net.member IS NOT DISTINCT FROM tile.member
WHERE tile.report <> 'revenue_by_category'
UNION ALL BY NAME
SELECT 2 AS model_version, 'revenue_by_category' AS report, subcategory AS member,
    sum(gross_amount - coalesce(discount_amount, 0))::BIGINT AS total_revenue
FROM matched_sale_lines
LEFT JOIN dim_product USING (product_id)
GROUP BY subcategory
