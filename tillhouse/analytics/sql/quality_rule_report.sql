-- uses: sales_rule_outcomes, bronze_account, bronze_opportunity, bronze_inventory, checked_products
WITH account AS (
    SELECT id IS NOT NULL AS "non-null id", name IS NOT NULL AS "non-null name" FROM bronze_account
), opportunity AS (
    SELECT id IS NOT NULL AS "non-null id", name IS NOT NULL AS "non-null name",
        (amount < 0) IS NOT TRUE AS "valid amount", (probability BETWEEN 0 AND 100) IS NOT FALSE AS "valid probability",
        stagename IN ('Prospecting', 'Closed Won', 'Closed Lost') AS "valid stage"
    FROM bronze_opportunity
), inventory AS (
    SELECT inventory_id IS NOT NULL AND trim(product_id, ' ') <> '' AS valid_inventory,
        stock_quantity > 0 AS valid_stock_quantity, trim(product_id, ' ') <> '' AS valid_product_id,
        trim(store_id, ' ') <> '' AS valid_store_id
    FROM bronze_inventory
), product AS (
    SELECT trim(product_id, ' ') <> '' AS valid_product_id, product_name <> '' AS valid_product_name,
        supplier_name <> '' AS valid_supplier, launch_date IS NOT NULL AS valid_launch_date,
        category IS NOT NULL AS valid_category, unit_price > 0 AS valid_price
    FROM checked_products
), transactions AS (
    SELECT * EXCLUDE (received_at) FROM sales_rule_outcomes
), counts (table_name, checked, rule_name, passed) AS (
    SELECT 'account', * FROM (SELECT count(*) AS checked, count(nullif(COLUMNS(*), false)) FROM account)
    UNPIVOT (passed FOR rule_name IN (COLUMNS(* EXCLUDE (checked))))
    UNION ALL
    SELECT 'opportunity', * FROM (SELECT count(*) AS checked, count(nullif(COLUMNS(*), false)) FROM opportunity)
    UNPIVOT (passed FOR rule_name IN (COLUMNS(* EXCLUDE (checked))))
    UNION ALL
    SELECT 'inventory', * FROM (SELECT count(*) AS checked, count(nullif(COLUMNS(*), false)) FROM inventory)
    UNPIVOT (passed FOR rule_name IN (COLUMNS(* EXCLUDE (checked))))
    UNION ALL
    SELECT 'product', * FROM (SELECT count(*) AS checked, count(nullif(COLUMNS(*), false)) FROM product)
    UNPIVOT (passed FOR rule_name IN (COLUMNS(* EXCLUDE (checked))))
    UNION ALL
    SELECT 'transactions', * FROM (SELECT count(*) AS checked, count(nullif(COLUMNS(*), false)) FROM transactions)
    UNPIVOT (passed FOR rule_name IN (COLUMNS(* EXCLUDE (checked))))
)
SELECT table_name, rule_name,
    CASE
        WHEN rule_name IN ('non-null id', 'non-null transaction_id', 'valid_inventory') THEN 'drop'
        WHEN table_name = 'product' AND rule_name IN ('valid_product_id', 'valid_product_name', 'valid_launch_date')
            THEN 'drop'
        ELSE 'warn'
    END AS action,
    passed AS passed_rows, checked - passed AS failed_rows
FROM counts
