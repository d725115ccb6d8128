-- uses: fact_inventory, dim_product
SELECT warehouse_location, category AS product_category, count(*) AS position_count,
    count(*) FILTER (inventory_status = 'LOW_STOCK') AS low_stock_count, count(*) - count(unit_price) AS unpriced_count,
    coalesce(sum(stock_quantity), 0)::BIGINT AS stock_units,
    coalesce(sum(stock_quantity * unit_price), 0) AS stock_value,
    coalesce(sum(reorder_level::BIGINT - stock_quantity) FILTER (inventory_status = 'LOW_STOCK'),
        0)::BIGINT AS shortfall_units
FROM fact_inventory
LEFT JOIN dim_product USING (product_id)
GROUP BY 1, 2
