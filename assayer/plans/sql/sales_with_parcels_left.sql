-- Every distinct sale with its parcel's land use, county and value where the parcel is known.
SELECT s.id AS sale_id, s.parcelid, s.transactiondate, s.logerror, p.id AS property_id,
       CASE WHEN isnan(p.propertylandusetypeid) THEN NULL ELSE p.propertylandusetypeid END AS propertylandusetypeid,
       CASE WHEN isnan(p.fips) THEN NULL ELSE p.fips END AS fips,
       CASE WHEN isnan(p.taxvaluedollarcnt) THEN NULL ELSE p.taxvaluedollarcnt END AS taxvaluedollarcnt
FROM (SELECT DISTINCT * FROM predictions_2017) s LEFT JOIN properties_2017 p USING (parcelid)
