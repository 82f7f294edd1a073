-- Nulls in the columns that the mart requires.
WITH counts (table_name, column_name, row_count, filled) AS (
    SELECT 'customers', 'town_city', count(*),
        count(town_city) FROM customers
    UNION ALL SELECT 'customers', 'county', count(*),
        count(county) FROM customers
    UNION ALL SELECT 'customers', 'country', count(*),
        count(country) FROM customers
    UNION ALL SELECT 'customer_payment_methods', 'payment_method_code', count(*),
        count(payment_method_code) FROM customer_payment_methods
    UNION ALL SELECT 'products', 'product_type_code', count(*),
        count(product_type_code) FROM products
    UNION ALL SELECT 'products', 'product_name', count(*),
        count(product_name) FROM products
    UNION ALL SELECT 'products', 'product_price', count(*),
        count(product_price) FROM products
    UNION ALL SELECT 'products', 'product_color', count(*),
        count(product_color) FROM products
    UNION ALL SELECT 'staging_customers', 'customer_id', count(*),
        count(customer_id) FROM staging_customers
    UNION ALL SELECT 'staging_customers', 'town_city', count(*),
        count(town_city) FROM staging_customers
    UNION ALL SELECT 'staging_customers', 'county', count(*),
        count(county) FROM staging_customers
    UNION ALL SELECT 'staging_customers', 'country', count(*),
        count(country) FROM staging_customers
    UNION ALL SELECT 'staging_customers', 'payment_method_code', count(*),
        count(payment_method_code) FROM staging_customers
    UNION ALL SELECT 'staging_products', 'product_id', count(*),
        count(product_id) FROM staging_products
    UNION ALL SELECT 'staging_products', 'product_type_code', count(*),
        count(product_type_code) FROM staging_products
    UNION ALL SELECT 'staging_products', 'product_name', count(*),
        count(product_name) FROM staging_products
    UNION ALL SELECT 'staging_products', 'product_price', count(*),
        count(product_price) FROM staging_products
    UNION ALL SELECT 'staging_products', 'product_color', count(*),
        count(product_color) FROM staging_products
)
SELECT table_name, column_name, row_count, row_count - filled AS null_rows, null_rows = 0 AS passed
FROM counts
