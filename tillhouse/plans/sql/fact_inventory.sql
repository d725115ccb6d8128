-- uses: silver_inventory
SELECT * EXCLUDE (store_id) FROM silver_inventory
