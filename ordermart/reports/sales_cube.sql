-- Sales for every subset of product type, country and customer kind.
WITH lines AS (
    SELECT order_id, order_item_quantity * order_item_price AS value,
           upper(rtrim(product_type_code, ' ')) AS product_type_code,
           upper(rtrim(country, ' ')) AS country,
           upper(rtrim(organisation_or_person, ' ')) AS organisation_or_person
    FROM order_items LEFT JOIN products USING (product_id)
    LEFT JOIN customer_orders USING (order_id) LEFT JOIN customers USING (customer_id)
)
SELECT grouping(product_type_code, country, organisation_or_person)::INT AS rolled_up,
       product_type_code, country, organisation_or_person, count(*) AS item_count,
       count(DISTINCT order_id) AS order_count, coalesce(sum(value), 0) AS amount
FROM lines
GROUP BY CUBE (product_type_code, country, organisation_or_person) HAVING count(*) > 0
