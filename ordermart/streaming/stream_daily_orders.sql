-- Orders per day and status.
SELECT date_order_placed::DATE AS order_date,
       upper(rtrim(order_status_code, ' ')) AS order_status_code, count(*) AS order_count,
       count(*) - count(customer_id) AS anonymous_orders,
       min(date_order_placed) AS first_order_at, max(date_order_placed) AS last_order_at
FROM customer_orders WHERE date_order_placed IS NOT NULL
GROUP BY ALL
