-- uses: silver_opportunity
SELECT upper(replace(trim(name, ' '), 'ß', 'SS')) AS match_name, count(*) AS deals,
    count(DISTINCT account_id) AS accounts
FROM silver_opportunity
GROUP BY 1
