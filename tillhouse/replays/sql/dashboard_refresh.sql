-- uses: kpi_totals, revenue_trend, revenue_by_category, revenue_by_channel, revenue_by_brand, revenue_by_customer_type
-- uses: revenue_by_payment_mode, state_performance, revenue_by_industry, revenue_by_country, transactions_by_month
SELECT 'kpi_totals' AS report, NULL::VARCHAR AS member, * FROM kpi_totals
UNION ALL BY NAME
SELECT 'revenue_trend' AS report, (month_start AT TIME ZONE 'UTC')::DATE::VARCHAR AS member, total_revenue
FROM revenue_trend
UNION ALL BY NAME SELECT 'revenue_by_category' AS report, * FROM revenue_by_category AS tile (member)
UNION ALL BY NAME SELECT 'revenue_by_channel' AS report, * FROM revenue_by_channel AS tile (member)
UNION ALL BY NAME SELECT 'revenue_by_brand' AS report, * FROM revenue_by_brand AS tile (member)
UNION ALL BY NAME SELECT 'revenue_by_customer_type' AS report, * FROM revenue_by_customer_type AS tile (member)
UNION ALL BY NAME SELECT 'revenue_by_payment_mode' AS report, * FROM revenue_by_payment_mode AS tile (member)
UNION ALL BY NAME SELECT 'state_performance' AS report, * FROM state_performance AS tile (member)
UNION ALL BY NAME SELECT 'revenue_by_industry' AS report, * FROM revenue_by_industry AS tile (member)
UNION ALL BY NAME SELECT 'revenue_by_country' AS report, * FROM revenue_by_country AS tile (member)
UNION ALL BY NAME SELECT 'transactions_by_month' AS report, * FROM transactions_by_month AS tile (member)
