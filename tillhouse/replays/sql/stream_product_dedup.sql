-- uses: conformed_product_changes
SELECT DISTINCT * EXCLUDE (delivery_no)
FROM conformed_product_changes
WHERE trim(product_id, ' ') <> '' AND product_name <> '' AND launch_date IS NOT NULL
