-- uses: dim_customer
WITH RECURSIVE contacts AS (
    SELECT customer_id, 'phone' AS kind, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM dim_customer
    UNION ALL
    SELECT customer_id, 'website', lower(trim(website, ' ')) FROM dim_customer
), links AS (
    SELECT a.customer_id AS a, b.customer_id AS b FROM contacts AS a JOIN contacts AS b USING (kind, contact)
    WHERE contact <> ''
), reachable AS (
    SELECT customer_id, customer_id AS other FROM dim_customer
    UNION
    SELECT customer_id, b FROM reachable JOIN links ON a = other
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY 1
