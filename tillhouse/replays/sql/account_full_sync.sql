-- uses: bronze_account
WITH versions AS (
    SELECT id, start_at, isdeleted, name, type, billingcity, 'feed' AS origin FROM bronze_account WHERE id IS NOT NULL
    UNION ALL
    SELECT id, lastmodifieddate, isdeleted, name, type, billingcity, 'export'
    FROM crm_account_export AS exported
    WHERE NOT EXISTS (FROM bronze_account AS known
        WHERE known.id = exported.id AND known.start_at >= exported.lastmodifieddate)
)
SELECT id, start_at,
    coalesce(
        lead(start_at) OVER (PARTITION BY id ORDER BY start_at),
        CASE WHEN id NOT IN (SELECT id FROM crm_account_export)
            THEN greatest(start_at, TIMESTAMPTZ '2027-01-05 00:00:00+00') END
    ) AS end_at,
    isdeleted, name, type, billingcity, origin
FROM versions
