-- feeds: pos_transactions = all_sale_lines
-- uses: silver_transactions, fact_sales, fact_inventory, dim_customer, dim_product, dim_calendar, quality_quarantine
WITH totals (table_name, row_count, key_count, revenue) AS (
    SELECT 'bronze_transactions', count(*), count(DISTINCT transaction_id), NULL FROM pos_transactions
    UNION ALL SELECT 'silver_account', count(*), count(DISTINCT id), NULL FROM silver_account
    UNION ALL SELECT 'silver_opportunity', count(*), count(DISTINCT id), NULL FROM silver_opportunity
    UNION ALL SELECT 'silver_product', count(*), count(DISTINCT product_id), NULL FROM silver_product
    UNION ALL SELECT 'silver_inventory', count(*), count(DISTINCT inventory_id), NULL FROM silver_inventory
    UNION ALL SELECT 'silver_transactions', count(*), count(DISTINCT transaction_id), sum(gross_amount)
    FROM silver_transactions
    UNION ALL SELECT 'dim_customer', count(*), count(DISTINCT customer_id), NULL FROM dim_customer
    UNION ALL SELECT 'dim_product', count(*), count(DISTINCT product_id), NULL FROM dim_product
    UNION ALL SELECT 'dim_calendar', count(*), count(DISTINCT date_key), NULL FROM dim_calendar
    UNION ALL SELECT 'fact_sales', count(*), count(DISTINCT transaction_id), sum(quantity::BIGINT * selling_price)
    FROM fact_sales
    UNION ALL SELECT 'fact_inventory', count(*), count(DISTINCT inventory_id), NULL FROM fact_inventory
)
SELECT table_name, row_count, key_count,
    (SELECT count(*) FROM quality_quarantine AS dropped
        WHERE 'silver_' || dropped.table_name = totals.table_name) AS dropped_rows,
    revenue::BIGINT AS revenue
FROM totals
