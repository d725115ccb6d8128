WITH states AS (
    SELECT strftime(month_start, '%Y-%m') AS year_month, inventory_updates.*
    FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) AS months (month_start)
    JOIN inventory_updates ON last_stock_update AT TIME ZONE 'UTC' < month_start + INTERVAL 1 MONTH
    WHERE inventory_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY month_start, inventory_id ORDER BY last_stock_update DESC, delivery_no DESC) = 1
)
SELECT year_month, warehouse_location, count(*) AS position_count,
    count(*) FILTER (stock_quantity < reorder_level) AS low_stock_count,
    coalesce(sum(stock_quantity), 0)::BIGINT AS stock_units
FROM states
WHERE trim(product_id, ' ') <> ''
GROUP BY 1, 2
