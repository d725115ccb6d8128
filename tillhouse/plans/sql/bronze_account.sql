-- Every version of every account. Deliveries without an id stay, without an end.
SELECT *,
    lastmodifieddate AS start_at,
    CASE WHEN id IS NOT NULL THEN lead(lastmodifieddate) OVER (PARTITION BY id ORDER BY lastmodifieddate) END AS end_at
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM crm_accounts)
    QUALIFY id IS NULL OR delivery_no = max(delivery_no) OVER (PARTITION BY id, lastmodifieddate)
)
