-- Most frequent present city and zip code, smallest on a tie, with its frequency.
WITH v AS (
  SELECT 'regionidcity' AS column_name, regionidcity AS value FROM properties_2017
  WHERE regionidcity IS NOT NULL AND NOT isnan(regionidcity)
  UNION ALL
  SELECT 'regionidzip', regionidzip FROM properties_2017
  WHERE regionidzip IS NOT NULL AND NOT isnan(regionidzip)
), c AS (SELECT column_name, value, count(*) AS frequency FROM v GROUP BY ALL),
names AS (SELECT * FROM (VALUES ('regionidcity'), ('regionidzip')) t(column_name))
SELECT n.column_name, b.value AS mode, coalesce(b.frequency, 0) AS frequency
FROM names n LEFT JOIN (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value ASC) = 1
) b USING (column_name)
