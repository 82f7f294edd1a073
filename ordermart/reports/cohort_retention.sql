-- Per month of first order, the customers that order in each later month.
WITH placed AS (
    SELECT customer_id, date_trunc('month', date_order_placed)::DATE AS month,
           min(month) OVER (PARTITION BY customer_id) AS cohort_month,
           date_diff('month', cohort_month, month) AS months_since
    FROM customer_orders WHERE customer_id IS NOT NULL AND date_order_placed IS NOT NULL
), grid AS (
    SELECT cohort_month, cohort_size, unnest(
        generate_series(0, date_diff('month', cohort_month, (SELECT max(month) FROM placed)))
    ) AS months_since
    FROM (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL)
)
SELECT cohort_month, months_since::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(customer_id) AS order_count,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM grid LEFT JOIN placed USING (cohort_month, months_since)
GROUP BY cohort_month, grid.months_since, cohort_size
