-- Every version of every product, found by walking through its images one at a time.
WITH RECURSIVE initial AS (
    SELECT product.* REPLACE (
        listed.code AS product_type_code, coalesce(product_size, 'N/A') AS product_size
    )
    FROM products product
    LEFT JOIN ref_codes listed ON listed.code_set = 'product_type'
        AND listed.code = upper(rtrim(product.product_type_code, ' '))
), images AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_at NULLS FIRST) AS step
    FROM (
        FROM initial
        UNION ALL BY NAME
        FROM staging_products WHERE product_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product_id, batch_at ORDER BY stage_id DESC) = 1
    )
), compared AS (
    -- The first tracked value is the one whose null a later version replaces.
    SELECT product_id, step, batch_at, list_transform(
        [product_size, product_name, product_price::VARCHAR, product_color, product_description,
         product_type_code],
        lambda v: lower(rtrim(v, ' '))
    ) AS staged, [coalesce(staged[1], 'n/a')] || staged[2:] AS revised
    FROM images
), walk AS (
    SELECT product_id, step, staged AS in_force, true AS opens FROM compared WHERE step = 1
    UNION ALL
    SELECT product_id, step, if(differs, revised, in_force), differs
    FROM (
        SELECT image.*, in_force, list_contains(
            list_transform(list_zip(in_force, staged), lambda pair: pair[1] <> pair[2]), true
        ) AS differs
        FROM walk JOIN compared image
            ON image.product_id = walk.product_id AND image.step = walk.step + 1
    )
)
SELECT product_id, (row_number() OVER w)::INT AS version_no,
       product_type_code, product_name, product_price, product_color,
       if(step > 1, coalesce(product_size, 'N/A'), product_size) AS product_size,
       product_description,
       lead(batch_at) OVER w IS NULL AS is_current,
       coalesce(lead(batch_at) OVER w, if(step > 1, '2999-12-30', '2999-12-31')::TIMESTAMP)
           AS end_date
FROM images JOIN walk USING (product_id, step)
WHERE opens
WINDOW w AS (PARTITION BY product_id ORDER BY step)
