WITH deliveries AS (
    SELECT 'inventory' AS source_table, inventory_id::VARCHAR AS record_key, delivery_no,
        last_stock_update AS cursor_value,
        received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' AS early
    FROM inventory_updates
    UNION
    SELECT 'product_catalog', product_id, delivery_no, updated_at, received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
    FROM product_catalog
), with_cursor AS (
    SELECT *, max(cursor_value) FILTER (early) OVER (PARTITION BY source_table) AS saved_cursor FROM deliveries
), pulled AS (
    SELECT source_table, record_key, list(cursor_value) AS cursors
    FROM with_cursor
    WHERE early OR cursor_value >= saved_cursor
    GROUP BY 1, 2
)
SELECT source_table, record_key, delivery_no, cursor_value, saved_cursor,
    CASE WHEN list_contains(cursors, cursor_value) THEN 'same_cursor'
        WHEN list_max(cursors) > cursor_value THEN 'superseded'
        ELSE 'lost' END AS effect
FROM with_cursor
LEFT JOIN pulled USING (source_table, record_key)
WHERE NOT early AND cursor_value < saved_cursor
