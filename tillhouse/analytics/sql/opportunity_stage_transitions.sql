WITH versions AS (
    SELECT * FROM crm_opportunities
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, lastmodifieddate ORDER BY delivery_no DESC) = 1
), stays AS (
    SELECT * FROM versions
    WINDOW deal AS (PARTITION BY id ORDER BY lastmodifieddate)
    QUALIFY row_number() OVER deal = 1 OR stagename IS DISTINCT FROM lag(stagename) OVER deal
), moves AS (
    SELECT id, stagename AS from_stage, lead(stagename) OVER deal AS to_stage,
        (lead(epoch_us(lastmodifieddate)) OVER deal - epoch_us(lastmodifieddate)) / 86400e6 AS days
    FROM stays
    WINDOW deal AS (PARTITION BY id ORDER BY lastmodifieddate)
)
SELECT from_stage, to_stage, count(*) AS transition_count, count(DISTINCT id) AS opportunity_count,
    avg(days) AS mean_days, median(days) AS median_days
FROM moves
WHERE days IS NOT NULL
GROUP BY 1, 2
