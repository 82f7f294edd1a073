-- How many staged rows have each partner, counted on the joined rows themselves.
WITH listed AS (
    SELECT code_set || ':' || code FROM ref_codes
), staged AS (
    SELECT line.order_item_id,
           head.order_id IS NOT NULL AS "order", product.product_id IS NOT NULL AS product,
           invoice.invoice_number IS NOT NULL AS invoice, payment_id IS NOT NULL AS payment,
           account.customer_id IS NOT NULL AS customer,
           customer_payment_id IS NOT NULL AS stored_method, shipment_id IS NOT NULL AS shipment,
           'product_type:' || upper(rtrim(product_type_code, ' ')) IN (FROM listed) AS product_type,
           'order_status:' || upper(rtrim(order_status_code, ' ')) IN (FROM listed) AS order_status,
           'order_item_status:' || upper(rtrim(order_item_status_code, ' ')) IN (FROM listed)
               AS order_item_status,
           'invoice_status:' || upper(rtrim(invoice_status_code, ' ')) IN (FROM listed)
               AS invoice_status,
           'payment_method:' || upper(rtrim(payment_method_code, ' ')) IN (FROM listed)
               AS payment_method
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
), matches AS (
    FROM staged UNPIVOT (found FOR step IN (COLUMNS(* EXCLUDE (order_item_id)))) WHERE found
), steps AS (
    SELECT unnest([
        'order', 'product', 'invoice', 'payment', 'customer', 'stored_method', 'shipment',
        'product_type', 'order_status', 'order_item_status', 'invoice_status', 'payment_method'
    ]) AS step
)
SELECT step, (SELECT count(*) FROM staged) AS staged_rows, count(order_item_id) AS matched_rows,
       count(DISTINCT order_item_id) AS matched_items
FROM steps LEFT JOIN matches USING (step)
GROUP BY step
