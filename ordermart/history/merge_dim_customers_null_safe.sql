-- A version for each image that differs from the one before it in a tracked attribute.
WITH initial AS (
    SELECT account.* EXCLUDE (address_line2, address_line3), credit_card_number,
           customer_payment_id, listed.code AS payment_method_code,
           listed.description AS payment_method_description
    FROM customers account
    LEFT JOIN customer_payment_methods method ON method.customer_id = account.customer_id
    LEFT JOIN ref_codes listed ON listed.code_set = 'payment_method'
        AND listed.code = upper(rtrim(method.payment_method_code, ' '))
    QUALIFY row_number() OVER (PARTITION BY account.customer_id ORDER BY customer_payment_id) = 1
), images AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_at NULLS FIRST) AS step
    FROM (
        FROM initial
        UNION ALL BY NAME
        FROM staging_customers WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id, batch_at ORDER BY stage_id DESC) = 1
    )
), compared AS (
    SELECT *,
        [last_name, organisation_name, email_address, login_name, login_password, phone_number,
         address_line1, address_line4, town_city, county, country, credit_card_number,
         customer_payment_id::VARCHAR, payment_method_code, payment_method_description] AS tracked
    FROM images
), versions AS (
    FROM compared
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY step)
)
SELECT customer_id, (row_number() OVER w)::INT AS version_no,
       organisation_or_person, organisation_name, gender, first_name, middle_initial, last_name,
       email_address, login_name, login_password, phone_number, address_line1, address_line4,
       town_city, county, country, credit_card_number, customer_payment_id, payment_method_code,
       payment_method_description,
       lead(batch_at) OVER w IS NULL AS is_current, batch_at AS start_date,
       coalesce(lead(batch_at) OVER w, TIMESTAMP '2999-12-31') AS end_date
FROM versions
WINDOW w AS (PARTITION BY customer_id ORDER BY step)
