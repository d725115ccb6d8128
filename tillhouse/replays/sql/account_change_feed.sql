-- uses: bronze_account
WITH first_sync AS (
    SELECT * EXCLUDE (delivery_no, received_at), lastmodifieddate AS start_at,
        lead(lastmodifieddate) OVER (PARTITION BY id ORDER BY lastmodifieddate) AS end_at
    FROM (
        SELECT * FROM crm_accounts
        WHERE id IS NOT NULL AND received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
        QUALIFY row_number() OVER (PARTITION BY id, lastmodifieddate ORDER BY delivery_no DESC) = 1
    )
), second_sync AS (
    SELECT * EXCLUDE (delivery_no, received_at) FROM bronze_account WHERE id IS NOT NULL
), changes AS (
    SELECT 'update_preimage' AS change_type, * FROM (FROM first_sync EXCEPT FROM second_sync)
    UNION ALL
    SELECT if(earlier.id IS NULL, 'insert', 'update_postimage'), later.*
    FROM (FROM second_sync EXCEPT FROM first_sync) AS later
    LEFT JOIN first_sync AS earlier ON earlier.id = later.id AND earlier.start_at = later.start_at
)
SELECT change_type, id, start_at, end_at, isdeleted, name, type, billingcity FROM changes
