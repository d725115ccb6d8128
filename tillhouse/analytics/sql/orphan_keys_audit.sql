-- uses: fact_sales, fact_inventory, dim_customer, dim_product, dim_calendar
SELECT link_name, missing_key, count(*) AS fact_rows
FROM (
    SELECT 'sales_customer' AS link_name, customer_id AS missing_key FROM fact_sales ANTI JOIN dim_customer
        USING (customer_id)
    UNION ALL
    SELECT 'sales_product', product_id FROM fact_sales ANTI JOIN dim_product USING (product_id)
    UNION ALL
    SELECT 'sales_calendar', transaction_date::VARCHAR FROM fact_sales ANTI JOIN dim_calendar
        ON date_key = transaction_date
    UNION ALL
    SELECT 'inventory_product', product_id FROM fact_inventory ANTI JOIN dim_product USING (product_id)
)
GROUP BY 1, 2
