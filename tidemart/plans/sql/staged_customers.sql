-- Customers as staged: zip prefix text (white space stripped) as an integer.
SELECT customer_id,
       customer_unique_id,
       CAST(regexp_replace(customer_zip_code_prefix, '^[\t\n\v\f\r\x{85}\pZ]+|[\t\n\v\f\r\x{85}\pZ]+$', '', 'g') AS BIGINT) AS customer_zip_code_prefix,
       customer_city,
       customer_state
FROM customers_dataset
