-- Each month's sales in both extracts, and the ways from one to the other.
WITH sold AS (
    SELECT false AS is_later, * FROM order_items LEFT JOIN customer_orders USING (order_id)
    UNION ALL
    SELECT true, * FROM later_order_items LEFT JOIN later_customer_orders USING (order_id)
), lines AS (
    SELECT is_later, date_trunc('month', date_order_placed)::DATE AS order_month,
           coalesce(order_item_quantity * order_item_price, 0)::DECIMAL(38, 4) AS amount,
           count(*) OVER (PARTITION BY order_item_id) = 2 AS in_both,
           count(*) OVER (PARTITION BY order_item_id, order_month) = 2 AS stays
    FROM sold
)
SELECT order_month,
       count(*) FILTER (NOT is_later) AS items_before, count(*) FILTER (is_later) AS items_after,
       sum(if(is_later, 0, amount)) AS amount_before,
       sum(if(is_later AND NOT in_both, amount, 0)) AS added,
       sum(if(NOT is_later AND NOT in_both, amount, 0)) AS deleted,
       sum(if(is_later AND in_both AND NOT stays, amount, 0)) AS moved_in,
       sum(if(NOT is_later AND in_both AND NOT stays, amount, 0)) AS moved_out,
       sum(if(stays, if(is_later, amount, -amount), 0)) AS corrected,
       sum(if(is_later, amount, 0)) AS amount_after
FROM lines GROUP BY order_month
