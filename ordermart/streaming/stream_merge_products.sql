-- A version for each image of a product that differs from the one before it.
WITH images AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_at NULLS FIRST) AS step
    FROM (
        FROM products
        UNION ALL BY NAME
        FROM staging_products WHERE product_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product_id, batch_at ORDER BY stage_id DESC) = 1
    )
), compared AS (
    SELECT *,
        [product_size, product_name, product_price::VARCHAR, product_color, product_description,
         product_type_code] AS tracked
    FROM images
), versions AS (
    FROM compared
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_id ORDER BY step)
)
SELECT product_id, (row_number() OVER w)::INT AS version_no,
       product_type_code, product_name, product_price, product_color, product_size,
       product_description,
       lead(batch_at) OVER w IS NULL AS is_current, batch_at AS start_date,
       coalesce(lead(batch_at) OVER w, TIMESTAMP '2999-12-31') AS end_date
FROM versions
WINDOW w AS (PARTITION BY product_id ORDER BY step)
