-- Keys that hold at least one row in a hundred.
WITH held (key_column, key_value, table_rows) AS (
    SELECT 'order_items.product_id', product_id, count(*) OVER () FROM order_items
    UNION ALL SELECT 'order_items.order_id', order_id, count(*) OVER () FROM order_items
    UNION ALL
    SELECT 'customer_orders.customer_id', customer_id, count(*) OVER () FROM customer_orders
)
SELECT key_column, key_value, count(*) AS estimated_rows, table_rows
FROM held WHERE key_value IS NOT NULL
GROUP BY key_column, key_value, table_rows HAVING count(*) * 100 >= table_rows
