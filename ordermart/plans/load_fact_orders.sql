-- One fact row per order line, shipment, invoice and payment.
WITH fact AS (
    SELECT DISTINCT line.order_id, line.order_item_id, account.customer_id, product.product_id,
           shipment.shipment_id, invoice.invoice_number,
           if(invoice.invoice_number IS NULL, NULL, coalesce(payment_id, 0)) AS payment_id,
           order_item_quantity, order_item_price, coalesce(payment_amount, 0) AS payment_amount,
           order_details, date_order_placed,
           coalesce(payment_date, TIMESTAMP '1900-01-01') AS payment_date,
           shipment_date, invoice_date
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
SELECT if(date_order_placed::DATE BETWEEN '2016-01-01' AND '2016-12-30',
          strftime(date_order_placed, '%Y%m%d')::INT, NULL) AS date_key,
       *
FROM fact
