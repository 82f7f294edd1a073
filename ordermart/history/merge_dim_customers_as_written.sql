-- All versions of each customer after its last image, when closed versions match again.
WITH RECURSIVE initial AS (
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
    -- The first tracked value is the one whose null a later version replaces.
    SELECT customer_id, step, batch_at, list_transform(
        [last_name, organisation_name, email_address, login_name, login_password, phone_number,
         address_line1, address_line4, town_city, county, country, credit_card_number,
         customer_payment_id::VARCHAR, payment_method_code, payment_method_description],
        lambda v: lower(rtrim(v, ' '))
    ) AS staged, [coalesce(staged[1], 'n/a')] || staged[2:] AS revised
    FROM images
), walk AS (
    SELECT customer_id, step AS seen, step, staged AS stored, NULL::TIMESTAMP AS closed_at
    FROM compared WHERE step = 1
    UNION ALL
    SELECT customer_id, seen + 1, if(is_copy, seen + 1, step), if(is_copy, revised, stored),
           CASE WHEN is_copy THEN NULL WHEN is_hit THEN batch_at ELSE closed_at END
    FROM (
        SELECT walk.*, batch_at, revised,
               list_transform(list_zip(stored, staged), lambda pair: pair[1] <> pair[2]) AS tests,
               list_contains(if(closed_at IS NULL, tests, tests[:-2]), true) AS is_hit
        FROM walk JOIN compared image
            ON image.customer_id = walk.customer_id AND image.step = seen + 1
    ), unnest(if(is_hit, [false, true], [false])) AS outcome (is_copy)
), last_state AS (
    FROM walk QUALIFY seen = max(seen) OVER (PARTITION BY customer_id)
)
SELECT customer_id, organisation_or_person, organisation_name,
       if(step > 1, coalesce(gender, 'N/A'), gender) AS gender,
       if(step > 1, coalesce(first_name, 'N/A'), first_name) AS first_name,
       if(step > 1, coalesce(middle_initial, 'N/A'), middle_initial) AS middle_initial,
       if(step > 1, coalesce(last_name, 'N/A'), last_name) AS last_name,
       email_address, login_name, login_password, phone_number, address_line1, address_line4,
       town_city, county, country, credit_card_number, customer_payment_id, payment_method_code,
       payment_method_description,
       closed_at IS NULL AS is_current, batch_at AS opened_at,
       coalesce(closed_at, TIMESTAMP '2999-12-31') AS end_date
FROM images JOIN last_state USING (customer_id, step)
