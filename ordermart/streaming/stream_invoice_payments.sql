-- Each dated invoice with the payments made within its term, if any.
SELECT invoices.invoice_number, payment_id, order_id, invoice_date, payment_date, payment_amount
FROM invoices
LEFT JOIN payments ON payments.invoice_number = invoices.invoice_number
    AND payment_date BETWEEN invoice_date AND invoice_date + INTERVAL 30 DAYS
WHERE invoice_date IS NOT NULL
