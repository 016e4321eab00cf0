-- Single-family records with both coordinates present.
SELECT id, parcelid, CASE WHEN isnan(fips) THEN NULL ELSE fips END AS fips, latitude, longitude
FROM properties_2017
WHERE propertylandusetypeid = 261 AND latitude IS NOT NULL AND NOT isnan(latitude)
  AND longitude IS NOT NULL AND NOT isnan(longitude)
