-- Keys from 0 through two loads of order lines.
WITH loads AS (
    SELECT order_item_id, if(date_order_placed < '2016-07-01', 1, 2) AS load_no
    FROM order_items LEFT JOIN customer_orders USING (order_id)
)
SELECT *, row_number() OVER (ORDER BY load_no, order_item_id) - 1 AS surrogate_key FROM loads
