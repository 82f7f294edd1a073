-- Monthly sales by the country of the last image before the order and of the last image of all.
WITH sales AS (
    SELECT *, date_order_placed::DATE AS day, order_item_quantity * order_item_price AS value
    FROM order_items JOIN customer_orders USING (order_id) WHERE date_order_placed IS NOT NULL
), images AS (
    SELECT *, coalesce(batch_at, '-infinity'::TIMESTAMP) AS since
    FROM (
        FROM customers
        UNION ALL BY NAME
        FROM staging_customers
        QUALIFY row_number() OVER (PARTITION BY customer_id, batch_at ORDER BY stage_id DESC) = 1
    )
), placed AS (
    SELECT day, value,
           (SELECT country FROM images
            WHERE images.customer_id = sales.customer_id AND since <= date_order_placed
            ORDER BY since DESC LIMIT 1) AS at_order,
           (SELECT country FROM images WHERE images.customer_id = sales.customer_id
            ORDER BY since DESC LIMIT 1) AS at_last
    FROM sales
)
SELECT date_trunc('month', day)::DATE AS order_month, upper(rtrim(at_order, ' ')) AS country_then,
       upper(rtrim(at_last, ' ')) AS country_now, count(*) AS item_count,
       coalesce(sum(value), 0) AS amount
FROM placed GROUP BY ALL
