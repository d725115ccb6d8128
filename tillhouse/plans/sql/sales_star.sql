-- Every fact row with the fifteen dimensions and the inputs of the measures.
-- uses: matched_sale_lines, dim_calendar, dim_product, dim_customer
SELECT date_key AS transaction_date, year, month, year_month, category AS product_category, brand, customer_type,
    customer_name, customer_city AS billing_city, customer_state AS billing_state, customer_country AS billing_country,
    industry, payment_mode, sales_channel, stage_name AS opportunity_stage,
    gross_amount, discount_amount, quantity, transaction_id, customer_id
FROM matched_sale_lines AS fact
LEFT JOIN dim_calendar ON date_key = fact.transaction_date
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_customer USING (customer_id)
