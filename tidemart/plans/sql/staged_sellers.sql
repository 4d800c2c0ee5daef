-- Sellers as staged: zip prefix text (white space stripped) as an integer.
SELECT seller_id,
       CAST(regexp_replace(seller_zip_code_prefix, '^[\t\n\v\f\r\x{85}\pZ]+|[\t\n\v\f\r\x{85}\pZ]+$', '', 'g') AS BIGINT) AS seller_zip_code_prefix,
       seller_city,
       seller_state
FROM sellers_dataset
