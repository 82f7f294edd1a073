-- Products by descending sales, classed by the share that the products before them make.
WITH sold AS (
    SELECT product_id, sum(order_item_quantity * order_item_price) AS amount
    FROM order_items WHERE product_id IS NOT NULL GROUP BY product_id HAVING amount > 0
), ranked AS (
    SELECT *, row_number() OVER w AS sales_rank, sum(amount) OVER w AS cumulative_amount
    FROM sold WINDOW w AS (ORDER BY amount DESC, product_id)
)
SELECT *, CASE WHEN (cumulative_amount - amount) * 5 < sum(amount) OVER () * 4 THEN 'A'
               WHEN (cumulative_amount - amount) * 20 < sum(amount) OVER () * 19 THEN 'B'
               ELSE 'C' END AS abc_class
FROM ranked
