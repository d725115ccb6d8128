-- uses: checked_products
SELECT product_id, product_name, category, subcategory, brand, unit_price, product_segment, supplier_name,
    end_at IS NULL AS is_active, launch_date, updated_at, start_at, end_at
FROM checked_products
WHERE trim(product_id, ' ') <> '' AND product_name <> '' AND launch_date IS NOT NULL
