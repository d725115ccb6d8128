SELECT inventory_id, product_id, stock_quantity, reorder_level,
    CASE WHEN stock_quantity < reorder_level THEN 'LOW_STOCK' ELSE 'HEALTHY' END AS inventory_status,
    warehouse_location, last_stock_update
FROM inventory_updates
WHERE inventory_id IS NOT NULL AND trim(product_id, ' ') <> ''
