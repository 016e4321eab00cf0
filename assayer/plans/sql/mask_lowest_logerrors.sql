-- Distinct sales with every log error at or below the second smallest blanked.
WITH s AS (SELECT DISTINCT * FROM predictions_2017),
lo AS (SELECT logerror FROM s WHERE logerror IS NOT NULL ORDER BY logerror LIMIT 2),
cut AS (SELECT CASE WHEN count(*) < 2 THEN 'Infinity'::DOUBLE ELSE max(logerror) END AS v FROM lo)
SELECT id, CASE WHEN logerror > v THEN logerror END AS logerror FROM s, cut
