-- Every version of every product. Deliveries without an id stay, without an end.
SELECT *,
    updated_at AS start_at,
    CASE WHEN product_id IS NOT NULL
        THEN lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) END AS end_at
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM product_catalog)
    QUALIFY product_id IS NULL OR delivery_no = max(delivery_no) OVER (PARTITION BY product_id, updated_at)
)
