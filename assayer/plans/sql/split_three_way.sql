-- Split of each distinct parcel from the first 32 bits of md5('123:' || parcelid).
WITH u AS (
  SELECT DISTINCT parcelid,
         CAST(('0x' || substr(md5('123:' || CAST(parcelid AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296e0 AS u
  FROM properties_2017
)
SELECT parcelid, CASE WHEN u < 0.64e0 THEN 'train' WHEN u < 0.8e0 THEN 'validate' ELSE 'test' END AS split
FROM u
