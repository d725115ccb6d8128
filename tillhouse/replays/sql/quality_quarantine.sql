-- uses: bronze_account, bronze_opportunity, bronze_inventory, checked_products
SELECT * FROM (
    SELECT 'transactions' AS table_name, transaction_id AS record_key, NULL::BIGINT AS delivery_no, source_file,
        received_at,
        if(transaction_id IS NULL, 'non-null transaction_id', '') AS failed_rules
    FROM pos_transactions
    UNION ALL
    SELECT 'account', id, delivery_no, NULL, received_at, if(id IS NULL, 'non-null id', '') FROM bronze_account
    UNION ALL
    SELECT 'opportunity', id, delivery_no, NULL, received_at, if(id IS NULL, 'non-null id', '') FROM bronze_opportunity
    UNION ALL
    SELECT 'inventory', inventory_id::VARCHAR, delivery_no, NULL, received_at,
        if(inventory_id IS NOT NULL AND trim(product_id, ' ') <> '', '', 'valid_inventory')
    FROM bronze_inventory
    UNION ALL
    SELECT 'product', product_id, delivery_no, NULL, received_at,
        concat_ws(',',
            if(launch_date IS NOT NULL, NULL, 'valid_launch_date'),
            if(trim(product_id, ' ') <> '', NULL, 'valid_product_id'),
            if(product_name <> '', NULL, 'valid_product_name'))
    FROM checked_products
)
WHERE failed_rules <> ''
