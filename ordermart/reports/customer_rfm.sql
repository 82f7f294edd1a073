-- Scores from each customer's rank in recency, frequency and amount.
WITH buyers AS (
    SELECT customer_id,
           (max(max(date_order_placed)::DATE) OVER () - max(date_order_placed)::DATE)::INT
               AS recency_days,
           count(DISTINCT order_id) AS order_count,
           coalesce(sum(order_item_quantity * order_item_price), 0) AS amount
    FROM customer_orders LEFT JOIN order_items USING (order_id)
    WHERE customer_id IS NOT NULL AND date_order_placed IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
