-- The five distinct sales with the smallest present log error, ties to the smaller id.
SELECT CAST(row_number() OVER (ORDER BY logerror, id) AS INTEGER) AS rank, id, parcelid, logerror
FROM (SELECT DISTINCT * FROM predictions_2017)
WHERE logerror IS NOT NULL AND NOT isnan(logerror)
ORDER BY logerror, id
LIMIT 5
