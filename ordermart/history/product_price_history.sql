-- The periods between a product's price changes, by the time of the change at the source.
WITH stated AS (
    SELECT product_id, product_price, NULL::TIMESTAMP AS valid_from
    FROM products WHERE product_price IS NOT NULL
    UNION ALL
    SELECT product_id, product_price, coalesce(changed_at, batch_at) AS valid_from
    FROM staging_products WHERE product_id IS NOT NULL AND product_price IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY product_id, valid_from ORDER BY batch_at DESC, stage_id DESC) = 1
), changes AS (
    FROM stated
    QUALIFY product_price IS DISTINCT FROM
        lag(product_price) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT product_id, (row_number() OVER w)::INT AS period_no, product_price, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
