-- uses: silver_account
SELECT id AS customer_id, customer_name, type AS customer_type, billing_city AS customer_city,
    billing_state AS customer_state, billing_country AS customer_country, phone, website, industry, annual_revenue,
    number_of_employees, description
FROM silver_account
WHERE is_active AND NOT is_deleted
