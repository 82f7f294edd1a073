-- The ten best-selling products per month and type.
WITH sales AS (
    SELECT *, date_order_placed::DATE AS day, order_item_quantity * order_item_price AS value
    FROM order_items JOIN customer_orders USING (order_id) WHERE date_order_placed IS NOT NULL
), sold AS (
    SELECT date_trunc('month', day)::DATE AS order_month,
           upper(rtrim(product_type_code, ' ')) AS type, product_id, product_name,
           coalesce(sum(order_item_quantity), 0)::BIGINT AS quantity,
           coalesce(sum(value), 0) AS amount
    FROM sales JOIN products USING (product_id) GROUP BY ALL
)
SELECT order_month, type AS product_type_code,
       (row_number() OVER (PARTITION BY order_month, type ORDER BY amount DESC, product_id))::INT
           AS sales_rank,
       product_id, product_name, quantity, amount
FROM sold
QUALIFY sales_rank <= 10
