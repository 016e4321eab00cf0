-- Ten equal-width bins of the distinct sales' present log error, empty bins included.
WITH s AS (SELECT DISTINCT * FROM predictions_2017),
v AS (SELECT logerror AS x FROM s WHERE logerror IS NOT NULL),
b AS (SELECT min(x) lo, max(x) hi, (max(x) - min(x)) / 10 AS w FROM v),
c AS (SELECT CAST(CASE WHEN w = 0 THEN 0 ELSE least(floor((x - lo) / w), 9) END AS INTEGER) AS bin, count(*) AS n
      FROM v, b GROUP BY 1),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(10))
SELECT bins.bin, lo + bins.bin * w AS lower, CASE WHEN w = 0 THEN lo ELSE lo + (bins.bin + 1) * w END AS upper,
       coalesce(c.n, 0) AS sales
FROM bins CROSS JOIN b LEFT JOIN c USING (bin)
WHERE lo IS NOT NULL
