-- Salted digests of each staged password and card number.
SELECT DISTINCT stage_id, customer_id, sha256('test-salt' || login_password) AS password_digest,
       sha256('test-salt' || credit_card_number) AS card_digest,
       if(length(digits) >= 5, right(digits, 4), NULL) AS card_last4
FROM (SELECT *, regexp_replace(credit_card_number, '[^0-9]', '', 'g') AS digits
      FROM staging_customers)
