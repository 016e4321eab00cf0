-- Records and mean lot size per county and cell of a 20 x 20 grid over the located single-family records.
WITH r AS (SELECT * FROM properties_2017 WHERE propertylandusetypeid = 261 AND latitude IS NOT NULL AND longitude IS NOT NULL),
b AS (SELECT min(latitude) y0, max(latitude) y1, min(longitude) x0, max(longitude) x1 FROM r)
SELECT fips,
       CAST(CASE WHEN y1 = y0 THEN 0 ELSE least(floor(20 * (latitude - y0) / (y1 - y0)), 19) END AS INTEGER) AS lat_bin,
       CAST(CASE WHEN x1 = x0 THEN 0 ELSE least(floor(20 * (longitude - x0) / (x1 - x0)), 19) END AS INTEGER) AS lon_bin,
       count(*) AS parcels, avg(lotsizesquarefeet) AS mean_lotsize
FROM r, b GROUP BY ALL
