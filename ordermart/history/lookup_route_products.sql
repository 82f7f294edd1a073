-- Whether each staged product was known before its batch.
SELECT DISTINCT stage_id, batch_at, product_id,
       CASE WHEN product_id IS NULL THEN 'rejected'
            WHEN product_id IN (SELECT product_id FROM products) OR EXISTS (
                FROM staging_products earlier
                WHERE earlier.product_id = staged.product_id AND earlier.batch_at < staged.batch_at
            ) THEN 'matched'
            ELSE 'unmatched' END AS route
FROM staging_products staged
