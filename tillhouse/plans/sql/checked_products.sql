-- The product versions that the quality rules see.
-- uses: conformed_product_changes, bronze_product
SELECT tidy.*, start_at, end_at, received_at
FROM conformed_product_changes AS tidy
JOIN bronze_product USING (delivery_no)
