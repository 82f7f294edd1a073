-- Quantiles of the time from order to shipment, picked from each group's sorted list.
WITH listed AS (
    SELECT date_trunc('month', date_order_placed)::DATE AS order_month,
           upper(rtrim(country, ' ')) AS country, count(*) AS n,
           list_sort(list((epoch_us(shipment_date) - epoch_us(date_order_placed)) // 1000000))
               AS times
    FROM shipments JOIN customer_orders USING (order_id) LEFT JOIN customers USING (customer_id)
    WHERE shipment_date >= date_order_placed
    GROUP BY ALL
)
SELECT order_month, country, n AS shipment_count,
       times[ceil(50 * n / 100)::BIGINT] AS p50_seconds,
       times[ceil(90 * n / 100)::BIGINT] AS p90_seconds,
       times[ceil(99 * n / 100)::BIGINT] AS p99_seconds, times[n] AS max_seconds
FROM listed
