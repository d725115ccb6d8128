-- uses: bronze_inventory
WITH stored AS (
    SELECT * EXCLUDE (delivery_no, received_at) FROM bronze_inventory WHERE inventory_id IS NOT NULL
)
SELECT if(inventory_id IN (SELECT inventory_id FROM inventory_snapshot), 'update_preimage', 'delete') AS change_type, *
FROM (FROM stored EXCEPT FROM inventory_snapshot)
UNION ALL
SELECT if(inventory_id IN (SELECT inventory_id FROM stored), 'update_postimage', 'insert'), *
FROM (FROM inventory_snapshot EXCEPT FROM stored)
