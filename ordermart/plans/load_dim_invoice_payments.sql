-- The invoices of orders that have lines, once per payment.
SELECT invoice_number, order_id, listed.code AS invoice_status_code,
       coalesce(payment_id, 0) AS payment_id, listed.description AS invoice_status_description
FROM invoices invoice
LEFT JOIN payments USING (invoice_number)
LEFT JOIN ref_codes listed ON listed.code_set = 'invoice_status'
    AND listed.code = upper(rtrim(invoice.invoice_status_code, ' '))
WHERE order_id IN (SELECT order_id FROM customer_orders JOIN order_items USING (order_id))
