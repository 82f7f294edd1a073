-- Customers and products that orders use but the initial tables lack.
WITH used AS (
    SELECT 'customer' AS dimension, customer_id AS member_id, date_order_placed AS used_at,
           (SELECT min(batch_at) FROM staging_customers s WHERE s.customer_id = o.customer_id)
               AS resolved_at
    FROM customer_orders o ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'product', product_id, date_order_placed,
           (SELECT min(batch_at) FROM staging_products s WHERE s.product_id = i.product_id)
    FROM order_items i LEFT JOIN customer_orders USING (order_id)
    ANTI JOIN products USING (product_id)
)
SELECT dimension, member_id, count(*) AS uses, min(used_at) AS first_used_at, resolved_at,
       count(used_at) FILTER (resolved_at IS NULL OR used_at < resolved_at) AS early_uses
FROM used WHERE member_id IS NOT NULL
GROUP BY dimension, member_id, resolved_at
