-- Per day, the order lines that open, close and are open.
WITH sales AS (
    SELECT *, date_order_placed::DATE AS day, order_item_quantity * order_item_price AS value
    FROM order_items JOIN customer_orders USING (order_id) WHERE date_order_placed IS NOT NULL
), shipped AS (
    SELECT order_item_id, min(shipment_date)::DATE AS left_on
    FROM shipment_items JOIN shipments USING (shipment_id) GROUP BY order_item_id
), spans AS (
    SELECT day AS opens, if(left_on < day, day, left_on) AS closes, value
    FROM sales LEFT JOIN shipped USING (order_item_id)
    WHERE upper(rtrim(order_item_status_code, ' ')) IS DISTINCT FROM 'CANCELLED'
), days AS (
    SELECT unnest(generate_series(min(opens), max(opens), INTERVAL 1 DAY))::DATE AS day FROM spans
)
SELECT day AS snapshot_date, count(*) FILTER (opens = day) AS opened_items,
       count(*) FILTER (closes = day) AS closed_items,
       count(opens) FILTER (closes IS DISTINCT FROM day) AS open_items,
       coalesce(sum(value) FILTER (closes IS DISTINCT FROM day), 0) AS open_amount
FROM days LEFT JOIN spans ON opens <= day AND day <= coalesce(closes, DATE '9999-12-31')
GROUP BY day
