-- What each product's lines were charged, against the list price at the time of the order.
WITH sales AS (
    SELECT *, date_order_placed::DATE AS day, order_item_quantity * order_item_price AS value
    FROM order_items JOIN customer_orders USING (order_id) WHERE date_order_placed IS NOT NULL
), images AS (
    SELECT *, coalesce(batch_at, '-infinity'::TIMESTAMP) AS since
    FROM (
        FROM products
        UNION ALL BY NAME
        FROM staging_products
        QUALIFY row_number() OVER (PARTITION BY product_id, batch_at ORDER BY stage_id DESC) = 1
    )
), priced AS (
    SELECT sales.*, product_price
    FROM sales JOIN images USING (product_id) WHERE since <= date_order_placed
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY since DESC) = 1
)
SELECT product_id, count(*) AS item_count,
       count(*) FILTER (order_item_price < product_price) AS discounted_items,
       sum(order_item_quantity * product_price) AS list_amount, sum(value) AS charged_amount,
       charged_amount::DOUBLE / list_amount::DOUBLE AS realisation
FROM priced
WHERE order_item_quantity > 0 AND order_item_price IS NOT NULL AND product_price > 0
GROUP BY product_id
