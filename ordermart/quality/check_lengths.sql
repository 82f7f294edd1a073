-- Texts that are longer than their mart column.
WITH cells AS (
    SELECT 'customers' AS table_name, customer_id AS row_id, name, value
    FROM customers
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (customer_id, address_line2, address_line3))))
    UNION ALL
    SELECT 'customer_payment_methods', customer_payment_id, name, value
    FROM customer_payment_methods
    UNPIVOT (value FOR name IN (payment_method_code, credit_card_number))
    UNION ALL
    SELECT 'products', product_id, name, value
    FROM products UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (product_id, product_price))))
    UNION ALL
    SELECT 'customer_orders', order_id, 'order_details', order_details FROM customer_orders
    UNION ALL
    SELECT 'shipments', shipment_id, 'shipment_tracking_number', shipment_tracking_number
    FROM shipments
    UNION ALL
    SELECT 'invoices', invoice_number, 'invoice_status_code', invoice_status_code FROM invoices
)
SELECT table_name, row_id, name AS column_name,
       CASE WHEN name = 'organisation_or_person' THEN 1
            WHEN name = 'payment_method_code' THEN 4
            WHEN name IN ('gender', 'product_type_code', 'product_size') THEN 10
            WHEN name IN ('login_password', 'shipment_tracking_number') THEN 25
            WHEN name IN ('product_name', 'product_description', 'order_details') THEN 100
            ELSE 50 END AS max_length,
       length(rtrim(value, ' '))::INT AS actual_length
FROM cells
WHERE actual_length > max_length
