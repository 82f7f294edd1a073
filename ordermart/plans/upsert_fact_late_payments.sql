-- The difference between the fact loaded from the early payments and that loaded from all.
WITH lines AS (
    SELECT order_item_id, invoice_number
    FROM order_items JOIN customer_orders USING (order_id) JOIN invoices USING (order_id)
), early AS (
    SELECT lines.*, payment_id, payment_amount
    FROM lines LEFT JOIN (FROM payments WHERE payment_date < '2016-10-01') USING (invoice_number)
), complete AS (
    SELECT lines.*, payment_id, payment_amount FROM lines LEFT JOIN payments USING (invoice_number)
), changes AS (
    SELECT *, 'INSERT' AS action FROM (FROM complete EXCEPT FROM early)
    UNION ALL SELECT *, 'DELETE' FROM (FROM early EXCEPT FROM complete)
)
SELECT order_item_id, invoice_number, coalesce(payment_id, 0) AS payment_id, action,
       coalesce(payment_amount, 0) AS payment_amount
FROM changes
