-- Source rows whose id is in none of the staged rows.
WITH staged AS (
    SELECT head.order_id, product.product_id, account.customer_id, invoice.invoice_number,
           payment_id, customer_payment_id, shipment_id
    FROM order_items line
    LEFT JOIN products product ON product.product_id = line.product_id
    LEFT JOIN (
        SELECT order_item_id, shipments.* FROM shipment_items JOIN shipments USING (shipment_id)
    ) shipment ON shipment.order_item_id = line.order_item_id
    LEFT JOIN customer_orders head ON head.order_id = line.order_id
    LEFT JOIN customers account ON account.customer_id = head.customer_id
    LEFT JOIN customer_payment_methods method ON method.customer_id = account.customer_id
    LEFT JOIN invoices invoice ON invoice.order_id = head.order_id
    LEFT JOIN payments payment ON payment.invoice_number = invoice.invoice_number
)
SELECT 'customer_orders' AS table_name, order_id AS row_id
FROM customer_orders ANTI JOIN staged USING (order_id)
UNION ALL SELECT 'products', product_id FROM products ANTI JOIN staged USING (product_id)
UNION ALL SELECT 'customers', customer_id FROM customers ANTI JOIN staged USING (customer_id)
UNION ALL SELECT 'invoices', invoice_number FROM invoices ANTI JOIN staged USING (invoice_number)
UNION ALL SELECT 'payments', payment_id FROM payments ANTI JOIN staged USING (payment_id)
UNION ALL SELECT 'shipments', shipment_id FROM shipments ANTI JOIN staged USING (shipment_id)
UNION ALL SELECT 'customer_payment_methods', customer_payment_id
          FROM customer_payment_methods ANTI JOIN staged USING (customer_payment_id)
