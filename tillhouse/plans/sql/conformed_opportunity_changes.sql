-- Every opportunity row that has an id, under its silver column names.
SELECT id, isdeleted AS is_deleted, accountid AS account_id, name, description, stagename AS stage_name, amount,
    CASE WHEN amount < 100000 THEN 'SMALL' ELSE 'MID_MARKET' END AS deal_size, probability, closedate AS close_date,
    type, nextstep AS next_step, leadsource AS lead_source, isclosed AS is_closed, iswon AS is_won,
    forecastcategory AS forecast_category, ownerid AS owner_id, createddate AS created_date,
    lastmodifieddate AS last_modified_date, delivery_no
FROM crm_opportunities
WHERE id IS NOT NULL
