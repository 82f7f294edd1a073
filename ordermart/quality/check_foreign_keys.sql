-- Ids without a parent row, and order days outside the calendar.
WITH dangling (reference, missing_value) AS (
    SELECT 'order_items.order_id', order_id
    FROM order_items ANTI JOIN customer_orders USING (order_id)
    UNION ALL
    SELECT 'invoices.order_id', order_id
    FROM invoices ANTI JOIN customer_orders USING (order_id)
    UNION ALL
    SELECT 'shipments.order_id', order_id
    FROM shipments ANTI JOIN customer_orders USING (order_id)
    UNION ALL
    SELECT 'shipment_items.order_id', order_id
    FROM shipment_items ANTI JOIN customer_orders USING (order_id)
    UNION ALL
    SELECT 'customer_orders.customer_id', customer_id
    FROM customer_orders ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'customer_payment_methods.customer_id', customer_id
    FROM customer_payment_methods ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'payments.invoice_number', invoice_number
    FROM payments ANTI JOIN invoices USING (invoice_number)
    UNION ALL
    SELECT 'shipments.invoice_number', invoice_number
    FROM shipments ANTI JOIN invoices USING (invoice_number)
    UNION ALL
    SELECT 'order_items.product_id', product_id
    FROM order_items ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'shipment_items.shipment_id', shipment_id
    FROM shipment_items ANTI JOIN shipments USING (shipment_id)
    UNION ALL
    SELECT 'shipment_items.order_item_id', order_item_id
    FROM shipment_items ANTI JOIN order_items USING (order_item_id)
    UNION ALL
    SELECT 'customer_orders.date_order_placed', strftime(date_order_placed, '%Y%m%d')::BIGINT
    FROM customer_orders WHERE date_order_placed::DATE NOT BETWEEN '2016-01-01' AND '2016-12-30'
)
SELECT *, count(*) AS row_count FROM dangling WHERE missing_value IS NOT NULL GROUP BY ALL
