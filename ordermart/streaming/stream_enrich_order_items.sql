-- Each order line with attributes of its order, customer and product.
SELECT order_item_id, order_id, product_id, customer_id, date_order_placed,
       strftime(date_order_placed, '%Y%m%d')::INT AS date_key, country, product_type_code,
       coalesce(product_size, 'N/A') AS product_size,
       (order_item_quantity * order_item_price)::DECIMAL(38, 4) AS amount
FROM order_items LEFT JOIN products USING (product_id)
LEFT JOIN customer_orders USING (order_id) LEFT JOIN customers USING (customer_id)
