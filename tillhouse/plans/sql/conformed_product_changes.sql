-- Every delivery of a product on sale, tidied and banded, before any rule applies.
WITH titled AS (
    SELECT DISTINCT *,
        list_transform(
            [product_name, category, subcategory, brand, supplier_name],
            lambda text: array_to_string(
                list_transform(string_split(trim(text, ' '), ' '), lambda word: upper(word[:1]) || lower(word[2:])), ' '
            )
        ) AS texts
    FROM product_catalog
    WHERE is_active
)
SELECT product_id, texts[1] AS product_name, texts[2] AS category, coalesce(texts[3], 'Unknown') AS subcategory,
    coalesce(texts[4], 'Unknown') AS brand,
    CASE WHEN titled.unit_price > 10000 THEN 'PREMIUM' WHEN titled.unit_price > 5000 THEN 'MID_RANGE' ELSE 'BUDGET' END
        AS product_segment,
    round(titled.unit_price, 2)::DECIMAL(18, 2) AS unit_price, texts[5] AS supplier_name, launch_date, updated_at,
    delivery_no
FROM titled
