-- Open balances per customer at the cut-off, by the age of the order's first live invoice.
WITH aged AS (
    SELECT order_id, DATE '2017-01-01' - min(invoice_date)::DATE AS age FROM invoices
    WHERE invoice_date < '2017-01-01'
      AND upper(rtrim(invoice_status_code, ' ')) IS DISTINCT FROM 'VOID'
    GROUP BY order_id
), postings AS (
    SELECT order_id, order_item_quantity * order_item_price AS value FROM order_items
    UNION ALL
    SELECT order_id, -payment_amount FROM payments JOIN invoices USING (invoice_number)
    WHERE payment_date < '2017-01-01'
), balances AS (
    SELECT order_id, sum(value) AS balance FROM postings GROUP BY order_id HAVING balance > 0
)
SELECT customer_id, count(*) AS open_orders, sum(balance) AS total_due,
       coalesce(sum(balance) FILTER (age <= 30), 0) AS due_0_30,
       coalesce(sum(balance) FILTER (age > 30 AND age <= 60), 0) AS due_31_60,
       coalesce(sum(balance) FILTER (age > 60 AND age <= 90), 0) AS due_61_90,
       coalesce(sum(balance) FILTER (age > 90), 0) AS due_over_90
FROM customer_orders JOIN aged USING (order_id) JOIN balances USING (order_id)
GROUP BY customer_id
