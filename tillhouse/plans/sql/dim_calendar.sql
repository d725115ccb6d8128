SELECT d AS date_key, year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month, day(d)::INT AS day,
    week(d)::INT AS week_of_year, (dayofweek(d) + 1)::INT AS day_of_week, dayname(d) AS day_name,
    monthname(d) AS month_name, strftime(d, '%Y-%m') AS year_month, year(d) || '-Q' || quarter(d) AS year_quarter,
    isodow(d) > 5 AS is_weekend, isodow(d) <= 5 AS is_weekday, d::VARCHAR AS date_string,
    epoch(d)::BIGINT AS date_timestamp
FROM (SELECT DATE '2025-01-01' + n::INT AS d FROM range(1461) AS days (n))
