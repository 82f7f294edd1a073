-- Business keys with several rows in one batch.
WITH staged AS (
    SELECT 'staging_customers' AS table_name, batch_at, customer_id AS business_id, stage_id,
           [UNPACK(COLUMNS(* EXCLUDE (stage_id, changed_at))::VARCHAR)] AS content
    FROM staging_customers
    UNION ALL
    SELECT 'staging_products', batch_at, product_id, stage_id,
           [UNPACK(COLUMNS(* EXCLUDE (stage_id, changed_at))::VARCHAR)]
    FROM staging_products
)
SELECT table_name, batch_at, business_id, count(*) AS row_count,
       count(DISTINCT stage_id) AS stage_ids, count(DISTINCT content) AS variants,
       max(stage_id) AS last_stage_id
FROM staged WHERE business_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
