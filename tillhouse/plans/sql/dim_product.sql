-- uses: silver_product
SELECT product_id, product_name, category, subcategory, brand, product_segment, unit_price, supplier_name,
    launch_date, updated_at
FROM silver_product
WHERE is_active
