-- Every day of the years that the source's dates span. Weeks are found by counting Sundays.
WITH seen AS (
    SELECT date_order_placed AS moment FROM customer_orders
    UNION ALL SELECT invoice_date FROM invoices
    UNION ALL SELECT shipment_date FROM shipments
    UNION ALL SELECT payment_date FROM payments
), days AS (
    SELECT unnest(generate_series(
        make_date(year(min(moment)), 1, 1), make_date(year(max(moment)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS d
    FROM seen
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS date, day(d)::INT AS day,
       if(day(d) % 10 BETWEEN 1 AND 3 AND day(d) // 10 <> 1, ['st', 'nd', 'rd'][day(d) % 10], 'th')
           AS day_suffix,
       (dayofweek(d) + 1)::INT AS weekday, dayname(d) AS weekday_name,
       upper(strftime(d, '%a')) AS weekday_name_short, dayname(d)[1] AS weekday_name_first_letter,
       day(d)::INT AS dow_in_month, dayofyear(d)::INT AS day_of_year,
       (count_if(day(d) = 1 OR dayofweek(d) = 0)
           OVER (PARTITION BY year(d), month(d) ORDER BY d))::INT AS week_of_month,
       (count_if(dayofyear(d) = 1 OR dayofweek(d) = 0)
           OVER (PARTITION BY year(d) ORDER BY d))::INT AS week_of_year,
       month(d)::INT AS month, monthname(d) AS month_name,
       upper(strftime(d, '%b')) AS month_name_short, monthname(d)[1] AS month_name_first_letter,
       quarter(d)::INT AS quarter,
       ['First', 'second', 'third', 'fourth'][quarter(d)] AS quarter_name,
       year(d)::INT AS year, strftime(d, '%m%Y') AS mmyyyy,
       upper(strftime(d, '%Y%b')) AS month_year, (isodow(d) >= 6)::INT AS is_weekend
FROM days
