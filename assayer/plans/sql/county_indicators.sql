-- 0/1 county indicators from the FIPS code; missing or other codes give zeros.
SELECT id, CASE WHEN isnan(fips) THEN NULL ELSE fips END AS fips,
       CAST(coalesce(fips = 6037, false) AS INTEGER) AS "LA",
       CAST(coalesce(fips = 6059, false) AS INTEGER) AS "Orange",
       CAST(coalesce(fips = 6111, false) AS INTEGER) AS "Ventura"
FROM properties_2017
