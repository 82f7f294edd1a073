-- Monthly sums over all staged rows, beside sums that take each line and payment once.
WITH staged AS (
    SELECT date_trunc('month', date_order_placed)::DATE AS order_month,
           order_item_quantity * order_item_price AS amount, payment_amount,
           row_number() OVER (PARTITION BY line.order_item_id) = 1 AS first_of_item,
           row_number() OVER (PARTITION BY payment_id) = 1 AS first_of_payment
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
SELECT order_month, count(*) AS staged_rows, count(*) FILTER (first_of_item) AS item_count,
       coalesce(sum(amount), 0) AS staged_amount,
       coalesce(sum(amount) FILTER (first_of_item), 0) AS true_amount,
       coalesce(sum(payment_amount), 0) AS staged_paid,
       coalesce(sum(payment_amount) FILTER (first_of_payment), 0) AS true_paid
FROM staged GROUP BY order_month
