-- Order lines with several staged rows, with the factors read off the joined rows themselves.
WITH counted AS (
    SELECT line.order_item_id, line.order_id, count(*) AS staged_rows,
           count(DISTINCT [invoice.invoice_number, payment_id]) AS billing_factor,
           count(DISTINCT [customer_payment_id]) AS method_factor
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
    GROUP BY ALL
)
SELECT order_item_id, order_id, staged_rows // billing_factor // method_factor AS shipment_factor,
       billing_factor, method_factor, staged_rows
FROM counted WHERE staged_rows > 1
