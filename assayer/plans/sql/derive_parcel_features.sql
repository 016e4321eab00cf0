-- County name, age, tax ratio and unit prices per record; NULL for missing inputs or zero divisors.
SELECT id, parcelid,
       CASE WHEN fips = 6037 THEN 'LA_County' WHEN fips = 6059 THEN 'Orange_County'
            WHEN fips = 6111 THEN 'Ventura_County' WHEN fips IS NULL THEN NULL
            WHEN fips = floor(fips) THEN CAST(CAST(fips AS BIGINT) AS VARCHAR) ELSE CAST(fips AS VARCHAR) END AS county,
       2017 - yearbuilt AS age,
       CASE WHEN taxvaluedollarcnt <> 0 THEN taxamount / taxvaluedollarcnt END AS taxrate,
       CASE WHEN lotsizesquarefeet <> 0 THEN landtaxvaluedollarcnt / lotsizesquarefeet END AS land_sqft_price,
       CASE WHEN calculatedfinishedsquarefeet <> 0
            THEN structuretaxvaluedollarcnt / calculatedfinishedsquarefeet END AS house_sqft_price
FROM properties_2017
