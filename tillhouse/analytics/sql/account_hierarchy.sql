-- uses: silver_account
WITH RECURSIVE accounts AS (
    SELECT id, parent_id FROM silver_account WHERE is_active
), rooted AS (
    SELECT id, id AS root_id, 0 AS depth FROM accounts
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM accounts)
    UNION ALL
    SELECT accounts.id, root_id, depth + 1 FROM accounts JOIN rooted ON parent_id = rooted.id
)
SELECT id AS account_id, root_id, depth, root_id IS NULL AS reaches_loop FROM accounts LEFT JOIN rooted USING (id)
