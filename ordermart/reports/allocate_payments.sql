-- Each order's payments spread over its lines, in whole units of 0.0001.
WITH lines AS (
    SELECT order_item_id, order_id,
           (order_item_quantity * order_item_price)::DECIMAL(38, 4) AS amount
    FROM order_items WHERE order_id IS NOT NULL AND amount > 0
), paid AS (
    SELECT order_id, (sum(payment_amount) * 10000)::HUGEINT AS units
    FROM payments JOIN invoices USING (invoice_number) GROUP BY order_id
), shares AS (
    SELECT lines.*, coalesce(units, 0) AS whole,
           whole * (amount * 10000)::HUGEINT
               // (sum(amount) OVER (PARTITION BY order_id) * 10000)::HUGEINT AS share,
           row_number() OVER (PARTITION BY order_id ORDER BY amount DESC, order_item_id) AS place
    FROM lines LEFT JOIN paid USING (order_id)
)
SELECT order_item_id, order_id, amount,
       ((share + if(place = 1, whole - sum(share) OVER (PARTITION BY order_id), 0))::DECIMAL(34, 0)
           * 0.0001)::DECIMAL(38, 4) AS allocated
FROM shares
