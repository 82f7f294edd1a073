-- Sales per week. Format %U calls the days before a year's first Sunday week 0.
WITH sales AS (
    SELECT *, date_order_placed::DATE AS day, order_item_quantity * order_item_price AS value
    FROM order_items JOIN customer_orders USING (order_id) WHERE date_order_placed IS NOT NULL
), weeks AS (
    SELECT year(day)::INT AS year,
           strftime(day, '%U')::INT + (dayofweek(date_trunc('year', day)) > 0)::INT AS week_of_year,
           greatest(day - dayofweek(day)::INT, date_trunc('year', day)::DATE) AS first_day,
           count(DISTINCT order_id) AS order_count, coalesce(sum(value), 0) AS amount,
           coalesce(sum(value) FILTER (isodow(day) >= 6), 0) AS weekend_amount
    FROM sales GROUP BY ALL
)
SELECT this.*, this.amount - previous.amount AS amount_change
FROM weeks this
LEFT JOIN weeks previous
    ON previous.year = this.year AND previous.week_of_year = this.week_of_year - 1
