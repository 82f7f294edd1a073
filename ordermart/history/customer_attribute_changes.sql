-- Each attribute in which a customer's image differs from the one before it.
WITH images AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_at NULLS FIRST) AS step
    FROM (
        FROM customers
        UNION ALL BY NAME
        FROM staging_customers WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id, batch_at ORDER BY stage_id DESC) = 1
    )
), cells AS (
    SELECT customer_id, batch_at, step, column_name, new,
           lag(new) OVER (PARTITION BY customer_id, column_name ORDER BY step) AS old
    FROM images UNPIVOT INCLUDE NULLS (new FOR column_name IN (
        organisation_or_person, organisation_name, gender, first_name, middle_initial, last_name,
        email_address, login_name, login_password, phone_number, address_line1, address_line4,
        town_city, county, country
    ))
)
SELECT customer_id, batch_at, column_name,
       CASE WHEN old IS NULL THEN 'filled' WHEN new IS NULL THEN 'cleared'
            WHEN lower(rtrim(old, ' ')) = lower(rtrim(new, ' ')) THEN 'cosmetic'
            ELSE 'changed' END AS kind,
       column_name NOT IN ('organisation_or_person', 'gender', 'first_name', 'middle_initial')
           AS tracked,
       if(column_name = 'login_password', NULL, old) AS old_value,
       if(column_name = 'login_password', NULL, new) AS new_value
FROM cells
WHERE step > 1 AND old IS DISTINCT FROM new
