-- The latest image of each customer that had been delivered by the instant.
SELECT customer_id, stage_id, batch_at, organisation_or_person, organisation_name, gender,
       first_name, middle_initial, last_name, email_address, login_name, login_password,
       phone_number, address_line1, address_line4, town_city, county, country
FROM (FROM customers UNION ALL BY NAME FROM staging_customers WHERE batch_at <= '2016-07-01 02:00')
WHERE customer_id IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY customer_id ORDER BY batch_at DESC NULLS LAST, stage_id DESC) = 1
