-- Twenty steps of PageRank over the explicit links between products.
WITH RECURSIVE lines AS (
    SELECT DISTINCT order_id, product_id FROM order_items
), links AS MATERIALIZED (
    SELECT a.product_id AS giver, b.product_id AS taker,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM lines a JOIN lines b USING (order_id) WHERE a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
), nodes AS (
    SELECT giver AS product_id, count(*) AS neighbours, count(*) OVER () AS n
    FROM links GROUP BY giver
), ranks (product_id, n, score, step) AS (
    SELECT product_id, n, 1 / n, 0 FROM nodes
    UNION ALL
    SELECT taker, n, 0.15 / n + 0.85 * sum(score * share), step + 1
    FROM ranks JOIN links ON giver = product_id WHERE step < 20
    GROUP BY taker, n, step
)
SELECT product_id, neighbours, score FROM ranks JOIN nodes USING (product_id) WHERE step = 20
