-- The newest row of every stock position, and every delivery without an id.
SELECT * FROM (SELECT DISTINCT * FROM inventory_updates)
QUALIFY inventory_id IS NULL
    OR row_number() OVER (PARTITION BY inventory_id ORDER BY last_stock_update DESC, delivery_no DESC) = 1
