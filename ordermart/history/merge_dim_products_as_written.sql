-- All versions of each product after its last image, when closed versions match again.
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
    SELECT product_id, step AS seen, step, staged AS stored, NULL::TIMESTAMP AS closed_at
    FROM compared WHERE step = 1
    UNION ALL
    SELECT product_id, seen + 1, if(is_copy, seen + 1, step), if(is_copy, revised, stored),
           CASE WHEN is_copy THEN NULL WHEN is_hit THEN batch_at ELSE closed_at END
    FROM (
        SELECT walk.*, batch_at, revised,
               list_transform(list_zip(stored, staged), lambda pair: pair[1] <> pair[2]) AS tests,
               list_contains(if(closed_at IS NULL, tests, tests[:-2]), true) AS is_hit
        FROM walk JOIN compared image
            ON image.product_id = walk.product_id AND image.step = seen + 1
    ), unnest(if(is_hit, [false, true], [false])) AS outcome (is_copy)
), last_state AS (
    FROM walk QUALIFY seen = max(seen) OVER (PARTITION BY product_id)
)
SELECT product_id, product_type_code, product_name, product_price, product_color,
       if(step > 1, coalesce(product_size, 'N/A'), product_size) AS product_size,
       product_description,
       closed_at IS NULL AS is_current, batch_at AS opened_at,
       coalesce(closed_at, if(step > 1, '2999-12-30', '2999-12-31')::TIMESTAMP) AS end_date
FROM images JOIN last_state USING (product_id, step)
