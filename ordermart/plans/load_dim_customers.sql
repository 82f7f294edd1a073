-- The customers that have an order line, each with its first payment method.
WITH accounts AS (
    SELECT account.* EXCLUDE (address_line2, address_line3), credit_card_number,
           customer_payment_id, listed.code AS payment_method_code,
           listed.description AS payment_method_description
    FROM customers account
    LEFT JOIN customer_payment_methods method ON method.customer_id = account.customer_id
    LEFT JOIN ref_codes listed ON listed.code_set = 'payment_method'
        AND listed.code = upper(rtrim(method.payment_method_code, ' '))
    QUALIFY row_number() OVER (PARTITION BY account.customer_id ORDER BY customer_payment_id) = 1
)
SELECT *, true AS is_current, TIMESTAMP '2999-12-31' AS end_date
FROM accounts
WHERE customer_id IN (SELECT customer_id FROM customer_orders JOIN order_items USING (order_id))
