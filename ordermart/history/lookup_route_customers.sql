-- Whether each staged customer was known before its batch.
SELECT DISTINCT stage_id, batch_at, customer_id,
       CASE WHEN customer_id IS NULL THEN 'rejected'
            WHEN customer_id IN (SELECT customer_id FROM customers) OR EXISTS (
                FROM staging_customers earlier
                WHERE earlier.customer_id = staged.customer_id
                    AND earlier.batch_at < staged.batch_at
            ) THEN 'matched'
            ELSE 'unmatched' END AS route
FROM staging_customers staged
