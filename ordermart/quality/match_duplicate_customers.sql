-- All pairs of accounts at one address, compared directly. The edit distance here counts bytes,
-- so each pair's characters are first mapped to single bytes.
WITH tidy AS (
    SELECT customer_id, nullif(lower(trim(
        COLUMNS(['first_name', 'last_name', 'address_line1', 'town_city']), ' '
    )), '') AS "\0"
    FROM customers
), accounts AS (
    SELECT *, string_split(concat_ws(' ', first_name, last_name), '') AS letters
    FROM tidy WHERE last_name IS NOT NULL
), pairs AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
           a.letters AS one, b.letters AS other, list_distinct(a.letters || b.letters) AS alphabet
    FROM accounts a JOIN accounts b USING (address_line1, town_city)
    WHERE a.customer_id < b.customer_id
)
FROM (
    SELECT customer_id_a, customer_id_b, levenshtein(
        array_to_string(list_transform(one, lambda c: chr(list_position(alphabet, c))), ''),
        array_to_string(list_transform(other, lambda c: chr(list_position(alphabet, c))), '')
    )::INT AS distance
    FROM pairs
)
WHERE distance <= 2
