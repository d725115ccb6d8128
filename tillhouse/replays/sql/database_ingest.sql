-- feeds: inventory_updates = pulled_inventory, product_catalog = pulled_products
-- uses: bronze_inventory, bronze_product
SELECT 'inventory' AS source_table, inventory_id::VARCHAR AS record_key, delivery_no, last_stock_update AS start_at,
    NULL::TIMESTAMPTZ AS end_at
FROM bronze_inventory
UNION ALL
SELECT 'product_catalog', product_id, delivery_no, start_at, end_at FROM bronze_product
