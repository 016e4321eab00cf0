-- The supplied estimate recovered as value * 10^logerror, and the log error recovered back.
WITH j AS (
  SELECT s.id AS sale_id, p.id AS property_id,
         CASE WHEN isnan(p.taxvaluedollarcnt) THEN NULL ELSE p.taxvaluedollarcnt END AS actual_value,
         CASE WHEN isnan(s.logerror) THEN NULL ELSE s.logerror END AS logerror
  FROM (SELECT DISTINCT * FROM predictions_2017) s JOIN properties_2017 p USING (parcelid)
)
SELECT sale_id, property_id, actual_value, logerror, actual_value * pow(10e0, logerror) AS estimated,
       CASE WHEN actual_value > 0 AND actual_value * pow(10e0, logerror) > 0
            THEN log10(actual_value * pow(10e0, logerror) / actual_value) END AS recovered_logerror
FROM j
