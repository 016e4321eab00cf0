-- Distinct sales whose parcel has no record.
SELECT id, parcelid, transactiondate, logerror
FROM (SELECT DISTINCT * FROM predictions_2017) s
WHERE NOT EXISTS (SELECT 1 FROM properties_2017 p WHERE p.parcelid = s.parcelid)
