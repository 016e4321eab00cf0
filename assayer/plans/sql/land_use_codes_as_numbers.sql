-- Land-use codes as numbers; text that is not one decimal number is rejected.
WITH codes AS (
  SELECT id, propertycountylandusecode AS code,
         regexp_extract(propertycountylandusecode,
                        '^[\s\pZ\x0b\x85\x1c-\x1f]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\pZ\x0b\x85\x1c-\x1f]*$',
                        1) AS number
  FROM properties_2017)
SELECT id, TRY_CAST(nullif(number, '') AS DOUBLE) AS use_code, code IS NOT NULL AND number = '' AS rejected
FROM codes
