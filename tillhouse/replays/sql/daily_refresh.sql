-- feeds: pos_transactions = all_sale_lines, product_catalog = pulled_products
-- uses: dashboard_refresh
SELECT * FROM dashboard_refresh
