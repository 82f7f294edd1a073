-- The products that have an order line.
WITH catalogue AS (
    SELECT product.* REPLACE (
        listed.code AS product_type_code, coalesce(product_size, 'N/A') AS product_size
    )
    FROM products product
    LEFT JOIN ref_codes listed ON listed.code_set = 'product_type'
        AND listed.code = upper(rtrim(product.product_type_code, ' '))
)
SELECT *, true AS is_current, TIMESTAMP '2999-12-31' AS end_date
FROM catalogue
WHERE product_id IN (SELECT product_id FROM order_items)
