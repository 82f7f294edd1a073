-- The orders that repeat an earlier one's customer and instant, and whether also its lines.
WITH contents AS (
    SELECT order_id, customer_id, date_order_placed,
           list_sort(list((product_id, order_item_quantity, order_item_price))
               FILTER (order_item_id IS NOT NULL)) AS lines,
           coalesce(sum(order_item_quantity * order_item_price), 0)::DECIMAL(38, 4) AS amount
    FROM customer_orders LEFT JOIN order_items USING (order_id)
    GROUP BY order_id, customer_id, date_order_placed
)
SELECT later.order_id, later.customer_id, later.date_order_placed, later.amount,
       coalesce(min(earlier.order_id) FILTER (earlier.lines IS NOT DISTINCT FROM later.lines),
                min(earlier.order_id)) AS original_order_id,
       bool_or(earlier.lines IS NOT DISTINCT FROM later.lines) AS same_lines
FROM contents later JOIN contents earlier
    ON earlier.customer_id = later.customer_id
    AND earlier.date_order_placed = later.date_order_placed
    AND earlier.order_id < later.order_id
GROUP BY ALL
