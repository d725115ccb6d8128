WITH accepted AS (
    SELECT *, coalesce(stock_quantity < reorder_level, false) AS is_low
    FROM (SELECT DISTINCT * FROM inventory_updates WHERE inventory_id IS NOT NULL)
    QUALIFY last_stock_update = max(last_stock_update)
        OVER (PARTITION BY inventory_id ORDER BY received_at, delivery_no)
)
SELECT delivery_no, inventory_id, product_id, store_id, stock_quantity, reorder_level, last_stock_update
FROM accepted
QUALIFY is_low AND NOT lag(is_low, 1, false) OVER (PARTITION BY inventory_id ORDER BY received_at, delivery_no)
