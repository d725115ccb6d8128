-- uses: bronze_inventory
SELECT * EXCLUDE (received_at) FROM bronze_inventory
