-- uses: fact_inventory, fact_sales, dim_product
WITH movements AS (
    SELECT product_id, stock_quantity, inventory_status, NULL AS quantity FROM fact_inventory
    UNION ALL
    SELECT product_id, NULL, NULL, quantity FROM fact_sales WHERE transaction_date BETWEEN '2026-10-03' AND '2026-12-31'
)
SELECT product_id, category AS product_category, coalesce(sum(stock_quantity), 0)::BIGINT AS stock_units,
    count(*) FILTER (inventory_status = 'LOW_STOCK') AS low_stock_count,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    CASE WHEN units_sold > 0 THEN stock_units * 90 / units_sold END AS days_of_cover
FROM dim_product
LEFT JOIN movements USING (product_id)
GROUP BY 1, 2
