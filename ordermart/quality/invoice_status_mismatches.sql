-- The invoices whose status contradicts their payments.
WITH balances AS (
    SELECT invoice_number, upper(rtrim(invoice_status_code, ' ')) AS status,
           count(payment_id) AS payment_count,
           coalesce(sum(payment_amount), 0)::DECIMAL(38, 4) AS paid
    FROM invoices LEFT JOIN payments USING (invoice_number)
    GROUP BY ALL
)
SELECT invoice_number, status AS invoice_status_code, payment_count, paid
FROM balances
WHERE status IN ('PAID', 'UNDERPAID') AND paid <= 0 OR status IN ('ISSUED', 'VOID') AND paid > 0
