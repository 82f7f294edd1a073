-- Payments that follow one of the same invoice and amount within ten minutes.
WITH marked AS (
    SELECT *, payment_date <= lag(payment_date) OVER (
        PARTITION BY invoice_number, payment_amount ORDER BY payment_date, payment_id
    ) + INTERVAL 600 SECONDS AS is_repeat
    FROM payments
    WHERE invoice_number IS NOT NULL AND payment_amount IS NOT NULL AND payment_date IS NOT NULL
)
SELECT payment_id, invoice_number, payment_amount,
       last_value(if(is_repeat, NULL, payment_id) IGNORE NULLS) OVER (
           PARTITION BY invoice_number, payment_amount ORDER BY payment_date, payment_id
       ) AS original_payment_id
FROM marked
QUALIFY is_repeat
