-- The rows that differ between the extracts, found by comparing them value by value.
WITH extracted(table_name, row_id, is_later, content) AS (
    SELECT 'order_items', order_item_id, false, to_json(t) FROM order_items t
    UNION ALL SELECT 'order_items', order_item_id, true, to_json(t) FROM later_order_items t
    UNION ALL SELECT 'customer_orders', order_id, false, to_json(t) FROM customer_orders t
    UNION ALL SELECT 'customer_orders', order_id, true, to_json(t) FROM later_customer_orders t
    UNION ALL SELECT 'invoices', invoice_number, false, to_json(t) FROM invoices t
    UNION ALL SELECT 'invoices', invoice_number, true, to_json(t) FROM later_invoices t
    UNION ALL SELECT 'payments', payment_id, false, to_json(t) FROM payments t
    UNION ALL SELECT 'payments', payment_id, true, to_json(t) FROM later_payments t
), paired AS (
    SELECT table_name, row_id, any_value(content) FILTER (NOT is_later) AS earlier,
           any_value(content) FILTER (is_later) AS later
    FROM extracted GROUP BY ALL
)
SELECT table_name, row_id,
       CASE WHEN earlier IS NULL THEN 'INSERT' WHEN later IS NULL THEN 'DELETE' ELSE 'UPDATE' END
           AS action,
       if(action = 'UPDATE', array_to_string(list_sort([
           name FOR name IN json_keys(later) IF (earlier ->> name) IS DISTINCT FROM (later ->> name)
       ]), ','), NULL) AS changed_columns
FROM paired WHERE earlier IS DISTINCT FROM later
