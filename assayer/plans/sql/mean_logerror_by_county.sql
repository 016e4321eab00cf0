-- Distinct sales by the county of the parcel's newest record; unknown parcels form the NULL group.
WITH county AS (
  SELECT parcelid, arg_max(CASE WHEN isnan(fips) THEN NULL ELSE fips END, id) AS fips
  FROM properties_2017 GROUP BY parcelid
)
SELECT c.fips, count(*) AS sales,
       avg(CASE WHEN isnan(s.logerror) THEN NULL ELSE s.logerror END) AS mean_logerror
FROM (SELECT DISTINCT * FROM predictions_2017) s LEFT JOIN county c USING (parcelid)
GROUP BY c.fips
