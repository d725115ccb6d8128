-- uses: bronze_product
SELECT * EXCLUDE (received_at) FROM bronze_product
