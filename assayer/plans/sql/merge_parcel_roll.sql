-- Newest record of each parcel (latest assessment year, then larger id) with the ids it replaced.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY parcelid ORDER BY assessmentyear DESC NULLS LAST, id DESC) AS place
  FROM properties_2017
), replaced AS (
  SELECT parcelid, list(id ORDER BY place) AS ids FROM r WHERE place > 1 GROUP BY parcelid
)
SELECT r.* EXCLUDE (place), coalesce(ids, []) AS replaced_ids
FROM r LEFT JOIN replaced USING (parcelid) WHERE place = 1
