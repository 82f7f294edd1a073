-- The order lines whose fact rows get a null product, customer or date key, and why.
WITH lines AS (
    SELECT order_item_id,
           CASE WHEN line.order_id IS NULL THEN 'no_order_id'
                WHEN head.order_id IS NULL THEN 'unknown_order' END AS of_order,
           CASE WHEN line.product_id IS NULL THEN 'no_product_id'
                WHEN line.product_id NOT IN (SELECT product_id FROM products)
                    THEN 'unknown_product' END AS of_product,
           CASE WHEN head.customer_id IS NULL THEN 'no_customer_id'
                WHEN head.customer_id NOT IN (SELECT customer_id FROM customers)
                    THEN 'unknown_customer' END AS of_customer,
           CASE WHEN date_order_placed IS NULL THEN 'no_order_date'
                WHEN date_order_placed < '2016-01-01' OR date_order_placed >= '2016-12-31'
                    THEN 'outside_calendar' END AS of_date
    FROM order_items line LEFT JOIN customer_orders head ON head.order_id = line.order_id
)
FROM (
    SELECT order_item_id, 'dim_products' AS dimension, of_product AS reason FROM lines
    UNION ALL SELECT order_item_id, 'dim_customers', coalesce(of_order, of_customer) FROM lines
    UNION ALL SELECT order_item_id, 'dim_date', coalesce(of_order, of_date) FROM lines
)
WHERE reason IS NOT NULL
