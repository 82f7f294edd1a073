-- Returned lines as a share of those not cancelled, per product and per type.
WITH counted AS (
    SELECT product_id, upper(rtrim(product_type_code, ' ')) AS product_type_code,
           count(*) AS item_count,
           count(*) FILTER (upper(rtrim(order_item_status_code, ' ')) = 'RETURNED')
               AS returned_items,
           count(*) FILTER (upper(rtrim(order_item_status_code, ' ')) = 'CANCELLED')
               AS cancelled_items
    FROM order_items JOIN products USING (product_id) GROUP BY ALL
)
SELECT *, returned_items / nullif(item_count - cancelled_items, 0) AS return_rate,
       sum(returned_items) OVER w / nullif(sum(item_count - cancelled_items) OVER w, 0)
           AS type_return_rate
FROM counted
WINDOW w AS (PARTITION BY product_type_code)
