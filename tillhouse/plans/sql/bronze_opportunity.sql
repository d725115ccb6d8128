-- The newest row of every opportunity, and every delivery without an id.
SELECT * FROM (SELECT DISTINCT * FROM crm_opportunities)
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC, delivery_no DESC) = 1
