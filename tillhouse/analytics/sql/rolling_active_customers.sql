-- uses: fact_sales, dim_calendar
SELECT date_key, count(DISTINCT customer_id) FILTER (transaction_date = date_key) AS customers_1_day,
    count(DISTINCT customer_id) FILTER (transaction_date > date_key - 7) AS customers_7_days,
    count(DISTINCT customer_id) AS customers_28_days
FROM dim_calendar
LEFT JOIN (SELECT DISTINCT customer_id, transaction_date FROM fact_sales)
    ON transaction_date BETWEEN date_key - 27 AND date_key
GROUP BY 1
