-- Stored codes that are not spelled as their code set lists them.
WITH stored (code_set, stored_value) AS (
    SELECT 'product_type', product_type_code FROM products
    UNION ALL SELECT 'order_status', order_status_code FROM customer_orders
    UNION ALL SELECT 'order_item_status', order_item_status_code FROM order_items
    UNION ALL SELECT 'invoice_status', invoice_status_code FROM invoices
    UNION ALL SELECT 'payment_method', payment_method_code FROM customer_payment_methods
)
SELECT stored.code_set, stored_value, count(*) AS row_count, near.code AS resolves_to
FROM stored
ANTI JOIN ref_codes exact ON exact.code_set = stored.code_set AND exact.code = stored_value
LEFT JOIN ref_codes near
    ON near.code_set = stored.code_set AND near.code = upper(rtrim(stored_value, ' '))
WHERE stored_value IS NOT NULL
GROUP BY ALL
