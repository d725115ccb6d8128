-- uses: silver_account, matched_sale_lines
WITH RECURSIVE accounts AS (
    SELECT id, parent_id,
        coalesce((SELECT sum(gross_amount) FROM matched_sale_lines WHERE customer_id = id), 0) AS revenue
    FROM silver_account
    WHERE is_active
), memberships AS (
    SELECT id AS member, revenue AS member_revenue, id AS owner FROM accounts
    UNION
    SELECT member, member_revenue, parent_id FROM memberships JOIN accounts ON id = owner
)
SELECT id AS account_id, revenue::BIGINT AS own_revenue, count(*) AS group_size,
    sum(member_revenue)::BIGINT AS group_revenue
FROM accounts
JOIN memberships ON owner = id
GROUP BY 1, 2
