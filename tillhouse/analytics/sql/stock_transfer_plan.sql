-- uses: fact_inventory
WITH surpluses AS (
    SELECT *, sum(units) OVER (PARTITION BY product_id ORDER BY units DESC, inventory_id) AS through
    FROM (SELECT *, stock_quantity - 2 * reorder_level::BIGINT AS units FROM fact_inventory)
    WHERE units > 0 AND reorder_level >= 0
), needs AS (
    SELECT *, sum(units) OVER (PARTITION BY product_id ORDER BY units DESC, inventory_id) AS through
    FROM (SELECT *, reorder_level::BIGINT - stock_quantity AS units FROM fact_inventory)
    WHERE units > 0 AND reorder_level >= 0
)
SELECT product_id, giver.inventory_id AS from_inventory_id, taker.inventory_id AS to_inventory_id,
    (least(giver.through, taker.through) - greatest(giver.through - giver.units, taker.through - taker.units))::BIGINT
        AS units
FROM surpluses AS giver
JOIN needs AS taker USING (product_id)
WHERE giver.through - giver.units < taker.through AND taker.through - taker.units < giver.through
