-- Each order with the totals of its lines, shipments, invoices and payments.
WITH lines AS (
    SELECT order_id, count(*) AS n, sum(order_item_quantity * order_item_price) AS value
    FROM order_items GROUP BY order_id
), shipped AS (
    SELECT order_items.order_id, count(DISTINCT order_item_id) AS n,
           min(shipment_date) AS first_shipped_at, max(shipment_date) AS last_shipped_at
    FROM order_items JOIN shipment_items USING (order_item_id) JOIN shipments USING (shipment_id)
    GROUP BY ALL
), invoiced AS (
    SELECT order_id, count(*) AS n, min(invoice_date) AS first_invoiced_at
    FROM invoices GROUP BY order_id
), settled AS (
    SELECT order_id, count(*) AS n, sum(payment_amount) AS value, max(payment_date) AS last_paid_at
    FROM invoices JOIN payments USING (invoice_number) GROUP BY order_id
)
SELECT order_id, customer_id, date_order_placed, coalesce(lines.n, 0) AS item_count,
       coalesce(lines.value, 0) AS amount, coalesce(shipped.n, 0) AS shipped_items,
       first_shipped_at, last_shipped_at, coalesce(invoiced.n, 0) AS invoice_count,
       first_invoiced_at, coalesce(settled.n, 0) AS payment_count,
       coalesce(settled.value, 0) AS paid, last_paid_at, amount - paid AS balance
FROM customer_orders
LEFT JOIN lines USING (order_id) LEFT JOIN shipped USING (order_id)
LEFT JOIN invoiced USING (order_id) LEFT JOIN settled USING (order_id)
