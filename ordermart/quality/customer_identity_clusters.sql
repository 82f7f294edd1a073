-- Each account with the lowest of all accounts that shared contact values lead to.
WITH RECURSIVE held (customer_id, kind, value) AS (
    SELECT customer_id, 'email', lower(trim(email_address, ' ')) FROM customers
    UNION ALL
    SELECT customer_id, 'phone', regexp_replace(phone_number, '[^0-9]', '', 'g') FROM customers
    UNION ALL
    SELECT DISTINCT customer_id, 'card', regexp_replace(credit_card_number, '[^0-9]', '', 'g')
    FROM customer_payment_methods JOIN customers USING (customer_id)
), linking AS (
    FROM held WHERE value <> '' QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20
), links AS (
    SELECT a.customer_id AS here, b.customer_id AS there
    FROM linking a JOIN linking b USING (kind, value)
), reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT customer_id, there FROM reach JOIN links ON here = reached
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach GROUP BY customer_id
