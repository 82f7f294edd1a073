-- Sales and payments per calendar month and country, summed straight from the sources.
WITH sold AS (
    SELECT order_id, count(*) AS lines, sum(order_item_quantity * order_item_price) AS amount
    FROM order_items GROUP BY order_id
), received AS (
    SELECT order_id, sum(payment_amount) AS paid
    FROM payments JOIN invoices USING (invoice_number) GROUP BY order_id
), heads AS (
    SELECT order_id, paid, upper(rtrim(country, ' ')) AS country, date_order_placed AS placed
    FROM customer_orders LEFT JOIN customers USING (customer_id) LEFT JOIN received USING (order_id)
)
SELECT year(placed)::INT AS year, month(placed)::INT AS month, country,
       sum(lines)::BIGINT AS item_count,
       coalesce(sum(amount), 0)::DECIMAL(38, 4) AS amount,
       coalesce(sum(paid), 0)::DECIMAL(38, 4) AS paid
FROM sold LEFT JOIN heads USING (order_id)
GROUP BY ALL
