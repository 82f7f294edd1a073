-- Each sale shared equally among its customer's stored payment methods.
WITH sales AS (
    SELECT *, date_order_placed::DATE AS day, order_item_quantity * order_item_price AS value
    FROM order_items JOIN customer_orders USING (order_id) WHERE date_order_placed IS NOT NULL
), shared AS (
    SELECT day, payment_method_code, coalesce(value, 0) AS value,
           1 / count(*) OVER (PARTITION BY order_item_id) AS share
    FROM sales LEFT JOIN customer_payment_methods USING (customer_id)
)
SELECT date_trunc('month', day)::DATE AS order_month,
       upper(rtrim(payment_method_code, ' ')) AS payment_method_code,
       fsum(share) AS item_share, fsum(share * value) AS amount_share
FROM shared GROUP BY ALL
