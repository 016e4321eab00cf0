-- Distinct sales with a present log error at or below q3 + 5 IQR.
WITH s AS (SELECT DISTINCT * FROM predictions_2017 WHERE logerror IS NOT NULL),
q AS (SELECT quantile_cont(logerror, [0.25, 0.75]) AS v FROM s)
SELECT id, logerror FROM s, q WHERE logerror <= v[2] + 5 * (v[2] - v[1])
