-- Each order line with its customer and product, from the source or else the first staged image.
WITH buyers AS (
    SELECT customer_id, 'known' AS state, town_city, country FROM customers
    UNION ALL
    SELECT customer_id, 'resolved', town_city, country
    FROM staging_customers ANTI JOIN customers USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_at, stage_id DESC) = 1
), goods AS (
    SELECT product_id, 'known' AS state, product_name, product_price FROM products
    UNION ALL
    SELECT product_id, 'resolved', product_name, product_price
    FROM staging_products ANTI JOIN products USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY batch_at, stage_id DESC) = 1
)
SELECT order_item_id, customer_id,
       if(customer_id IS NULL, NULL, coalesce(buyers.state, 'inferred')) AS customer_state,
       town_city, country, product_id,
       if(product_id IS NULL, NULL, coalesce(goods.state, 'inferred')) AS product_state,
       product_name, product_price
FROM order_items LEFT JOIN customer_orders USING (order_id)
LEFT JOIN buyers USING (customer_id) LEFT JOIN goods USING (product_id)
