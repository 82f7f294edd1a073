-- Sales by month, quarter, year and overall.
WITH sales AS (
    SELECT *, date_order_placed::DATE AS day, order_item_quantity * order_item_price AS value
    FROM order_items JOIN customer_orders USING (order_id) WHERE date_order_placed IS NOT NULL
), periods AS (
    SELECT *, year(day)::INT AS year, quarter(day)::INT AS quarter, month(day)::INT AS month
    FROM sales
)
SELECT CASE grouping(year, quarter, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       year, quarter, month, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(order_item_quantity), 0)::BIGINT AS quantity, coalesce(sum(value), 0) AS amount
FROM periods
GROUP BY ROLLUP (year, quarter, month) HAVING count(*) > 0
