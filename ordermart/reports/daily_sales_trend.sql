-- Sales per product type and day, with trailing sums.
WITH sales AS (
    SELECT *, date_order_placed::DATE AS day, order_item_quantity * order_item_price AS value
    FROM order_items JOIN customer_orders USING (order_id) WHERE date_order_placed IS NOT NULL
), typed AS (
    SELECT upper(rtrim(product_type_code, ' ')) AS type, day, value
    FROM sales LEFT JOIN products USING (product_id)
), grid AS (
    SELECT type AS product_type_code, unnest(
        (SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM sales)
    )::DATE AS sale_date
    FROM (SELECT DISTINCT type FROM typed)
), days AS (
    SELECT product_type_code, sale_date, count(day) AS item_count, coalesce(sum(value), 0) AS amount
    FROM grid LEFT JOIN typed ON type IS NOT DISTINCT FROM product_type_code AND day = sale_date
    GROUP BY ALL
)
SELECT *,
       sum(amount) OVER (
           PARTITION BY product_type_code ORDER BY sale_date RANGE INTERVAL 6 DAYS PRECEDING
       ) AS amount_7d,
       sum(amount) OVER (PARTITION BY product_type_code, year(sale_date) ORDER BY sale_date)
           AS amount_ytd
FROM days
