-- Pairs and triples in at least five orders, by listing those of every order.
WITH lines AS (
    SELECT DISTINCT order_id, product_id FROM order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), sets AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, NULL::BIGINT AS product_c
    FROM lines a JOIN lines b USING (order_id) WHERE a.product_id < b.product_id
    UNION ALL
    SELECT a.product_id, b.product_id, c.product_id
    FROM lines a JOIN lines b USING (order_id) JOIN lines c USING (order_id)
    WHERE a.product_id < b.product_id AND b.product_id < c.product_id
), frequent AS (
    SELECT *, count(*) AS support FROM sets GROUP BY ALL HAVING support >= 5
), shares AS (
    SELECT product_id, count(*) / (SELECT count(DISTINCT order_id) FROM lines) AS share
    FROM lines GROUP BY product_id
)
SELECT frequent.*, support / (SELECT count(DISTINCT order_id) FROM lines)
           / (a.share * b.share * coalesce(c.share, 1)) AS lift
FROM frequent
JOIN shares a ON a.product_id = product_a
JOIN shares b ON b.product_id = product_b
LEFT JOIN shares c ON c.product_id = product_c
