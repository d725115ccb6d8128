-- uses: bronze_account
SELECT id, isdeleted AS is_deleted, upper(replace(trim(name, ' '), 'ß', 'SS')) AS customer_name, type,
    parentid AS parent_id,
    billingstreet AS billing_street, billingcity AS billing_city, billingstate AS billing_state,
    billingpostalcode AS billing_postal_code, billingcountry AS billing_country,
    shippingstreet AS shipping_street, shippingcity AS shipping_city, shippingstate AS shipping_state,
    shippingpostalcode AS shipping_postal_code, shippingcountry AS shipping_country,
    phone, website, coalesce(industry, 'UNKNOWN') AS industry, annualrevenue AS annual_revenue,
    numberofemployees AS number_of_employees, description, end_at IS NULL AS is_active
FROM bronze_account
WHERE id IS NOT NULL
