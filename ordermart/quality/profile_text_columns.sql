-- Counts of nulls, blanks and distinct values, and the greatest length, per text column.
WITH cells AS (
    SELECT 'customers' AS table_name, column_name, value FROM customers
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (customer_id))))
    UNION ALL
    SELECT 'products', column_name, value FROM products
    UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (COLUMNS(* EXCLUDE (product_id, product_price))))
    UNION ALL
    SELECT 'customer_orders', column_name, value FROM customer_orders
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_status_code, order_details))
    UNION ALL
    SELECT 'shipments', column_name, value FROM shipments
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (shipment_tracking_number, other_shipment_details)
    )
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS alike FROM cells
), declared AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE data_type = 'VARCHAR'
      AND table_name IN ('customers', 'products', 'customer_orders', 'shipments')
)
SELECT table_name, column_name, count(alike) AS row_count,
       count(alike) - count(value) AS null_rows,
       count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
       count(*) FILTER (regexp_matches(value, '[^\x00-\x7F]')) AS non_ascii_rows,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length,
       coalesce(max(alike), 0) AS top_value_rows
FROM declared LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
