-- uses: sales_star
WITH activity AS (
    SELECT customer_id, min(year_month) OVER customer AS cohort_month,
        year * 12 + month - min(year * 12 + month) OVER customer AS months_since
    FROM sales_star
    WHERE customer_id IS NOT NULL AND year IS NOT NULL
    WINDOW customer AS (PARTITION BY customer_id)
)
SELECT cohort_month, months_since, count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention
FROM activity
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM activity GROUP BY 1) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
