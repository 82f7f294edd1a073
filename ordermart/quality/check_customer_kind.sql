-- Customer rows that are neither an organisation nor a person.
FROM (
    SELECT 'customers' AS table_name, customer_id AS row_id, customer_id, organisation_or_person
    FROM customers
    UNION
    SELECT 'staging_customers', stage_id, customer_id, organisation_or_person FROM staging_customers
)
WHERE rtrim(organisation_or_person, ' ') NOT IN ('O', 'P', 'o', 'p')
