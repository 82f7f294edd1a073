-- Each order line with the last customer and product images delivered by the time of its order.
WITH customer_images AS (
    SELECT *, coalesce(batch_at, '-infinity'::TIMESTAMP) AS since
    FROM (
        FROM customers
        UNION ALL BY NAME
        FROM staging_customers
        QUALIFY row_number() OVER (PARTITION BY customer_id, batch_at ORDER BY stage_id DESC) = 1
    )
), product_images AS (
    SELECT *, coalesce(batch_at, '-infinity'::TIMESTAMP) AS since
    FROM (
        FROM products
        UNION ALL BY NAME
        FROM staging_products
        QUALIFY row_number() OVER (PARTITION BY product_id, batch_at ORDER BY stage_id DESC) = 1
    )
), lines AS (
    SELECT order_item_id, customer_id, product_id,
           coalesce(date_order_placed, '-infinity'::TIMESTAMP) AS placed
    FROM order_items LEFT JOIN customer_orders USING (order_id)
)
SELECT order_item_id, lines.customer_id, lines.product_id, c.stage_id AS customer_stage_id,
       p.stage_id AS product_stage_id, town_city, country, product_type_code, product_price
FROM lines
LEFT JOIN customer_images c ON c.customer_id = lines.customer_id AND c.since <= placed
LEFT JOIN product_images p ON p.product_id = lines.product_id AND p.since <= placed
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY c.since DESC, p.since DESC) = 1
