WITH versions AS (
    SELECT *, coalesce(stock_quantity < reorder_level, false) AS is_low
    FROM inventory_updates
    WHERE inventory_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inventory_id, last_stock_update ORDER BY delivery_no DESC) = 1
), numbered AS (
    SELECT *, count(*) FILTER (NOT is_low) OVER stock AS spell, lead(last_stock_update) OVER stock AS next_update
    FROM versions
    WINDOW stock AS (PARTITION BY inventory_id ORDER BY last_stock_update)
)
SELECT inventory_id, first(product_id ORDER BY last_stock_update) AS product_id, min(last_stock_update) AS started_at,
    last(next_update ORDER BY last_stock_update) AS ended_at, count(*) AS update_count,
    min(stock_quantity) AS lowest_stock
FROM numbered
WHERE is_low
GROUP BY inventory_id, spell
