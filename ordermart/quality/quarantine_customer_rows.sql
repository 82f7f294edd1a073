-- The declared rules that each staged customer row breaks.
WITH cells AS (
    FROM (SELECT DISTINCT stage_id, COLUMNS(* EXCLUDE (stage_id))::VARCHAR FROM staging_customers)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (stage_id))))
), broken AS (
    SELECT stage_id, 'null:' || name AS reason FROM cells
    WHERE value IS NULL
      AND name IN ('customer_id', 'town_city', 'county', 'country', 'payment_method_code')
    UNION ALL
    SELECT stage_id, 'length:' || name FROM cells
    WHERE length(rtrim(value, ' ')) > CASE name
        WHEN 'organisation_or_person' THEN 1 WHEN 'payment_method_code' THEN 4
        WHEN 'gender' THEN 10 WHEN 'login_password' THEN 25 ELSE 50 END
    UNION ALL
    SELECT stage_id, 'check:' || name FROM cells
    WHERE name = 'organisation_or_person' AND rtrim(value, ' ') NOT IN ('O', 'P', 'o', 'p')
)
SELECT stage_id, customer_id, count(reason) = 0 AS accepted,
       coalesce(string_agg(reason, ',' ORDER BY reason), '') AS reasons
FROM (SELECT DISTINCT stage_id, customer_id FROM staging_customers)
LEFT JOIN broken USING (stage_id)
GROUP BY stage_id, customer_id
