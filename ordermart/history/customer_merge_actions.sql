-- What the merge does with each staged customer row.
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
    SELECT customer_id, step, staged AS in_force, true AS opens FROM compared WHERE step = 1
    UNION ALL
    SELECT customer_id, step, if(differs, revised, in_force), differs
    FROM (
        SELECT image.*, in_force, list_contains(
            list_transform(list_zip(in_force, staged), lambda pair: pair[1] <> pair[2]), true
        ) AS differs
        FROM walk JOIN compared image
            ON image.customer_id = walk.customer_id AND image.step = walk.step + 1
    )
), outcomes AS (
    SELECT stage_id,
           CASE WHEN step = 1 THEN 'INSERT' WHEN opens THEN 'UPDATE' ELSE 'NONE' END AS outcome
    FROM images JOIN walk USING (customer_id, step)
)
SELECT DISTINCT stage_id, batch_at, customer_id,
       if(customer_id IS NULL, 'REJECTED', coalesce(outcome, 'SUPERSEDED')) AS action
FROM staging_customers LEFT JOIN outcomes USING (stage_id)
