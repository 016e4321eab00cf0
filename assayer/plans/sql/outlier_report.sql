-- Outlier counts by 5 x IQR fences, 5 population deviations and the 0.9995 quantile.
SELECT 'bathroomcnt' AS column_name,
  coalesce((SELECT count(*) FILTER (WHERE bathroomcnt < q[1] - 5 * (q[2] - q[1]) OR bathroomcnt > q[2] + 5 * (q[2] - q[1])) FROM properties_2017), 0) AS iqr_outliers,
  coalesce((SELECT CASE WHEN s > 0 THEN count(*) FILTER (WHERE abs(bathroomcnt - m) > 5 * s) ELSE 0 END FROM properties_2017), 0) AS zscore_outliers,
  coalesce((SELECT count(*) FILTER (WHERE bathroomcnt > q[3]) FROM properties_2017), 0) AS percentile_outliers
FROM (SELECT quantile_cont(bathroomcnt, [0.25, 0.75, 0.9995]) AS q, avg(bathroomcnt) AS m, stddev_pop(bathroomcnt) AS s FROM properties_2017)
UNION ALL
SELECT 'bedroomcnt' AS column_name,
  coalesce((SELECT count(*) FILTER (WHERE bedroomcnt < q[1] - 5 * (q[2] - q[1]) OR bedroomcnt > q[2] + 5 * (q[2] - q[1])) FROM properties_2017), 0) AS iqr_outliers,
  coalesce((SELECT CASE WHEN s > 0 THEN count(*) FILTER (WHERE abs(bedroomcnt - m) > 5 * s) ELSE 0 END FROM properties_2017), 0) AS zscore_outliers,
  coalesce((SELECT count(*) FILTER (WHERE bedroomcnt > q[3]) FROM properties_2017), 0) AS percentile_outliers
FROM (SELECT quantile_cont(bedroomcnt, [0.25, 0.75, 0.9995]) AS q, avg(bedroomcnt) AS m, stddev_pop(bedroomcnt) AS s FROM properties_2017)
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name,
  coalesce((SELECT count(*) FILTER (WHERE calculatedfinishedsquarefeet < q[1] - 5 * (q[2] - q[1]) OR calculatedfinishedsquarefeet > q[2] + 5 * (q[2] - q[1])) FROM properties_2017), 0) AS iqr_outliers,
  coalesce((SELECT CASE WHEN s > 0 THEN count(*) FILTER (WHERE abs(calculatedfinishedsquarefeet - m) > 5 * s) ELSE 0 END FROM properties_2017), 0) AS zscore_outliers,
  coalesce((SELECT count(*) FILTER (WHERE calculatedfinishedsquarefeet > q[3]) FROM properties_2017), 0) AS percentile_outliers
FROM (SELECT quantile_cont(calculatedfinishedsquarefeet, [0.25, 0.75, 0.9995]) AS q, avg(calculatedfinishedsquarefeet) AS m, stddev_pop(calculatedfinishedsquarefeet) AS s FROM properties_2017)
UNION ALL
SELECT 'lotsizesquarefeet' AS column_name,
  coalesce((SELECT count(*) FILTER (WHERE lotsizesquarefeet < q[1] - 5 * (q[2] - q[1]) OR lotsizesquarefeet > q[2] + 5 * (q[2] - q[1])) FROM properties_2017), 0) AS iqr_outliers,
  coalesce((SELECT CASE WHEN s > 0 THEN count(*) FILTER (WHERE abs(lotsizesquarefeet - m) > 5 * s) ELSE 0 END FROM properties_2017), 0) AS zscore_outliers,
  coalesce((SELECT count(*) FILTER (WHERE lotsizesquarefeet > q[3]) FROM properties_2017), 0) AS percentile_outliers
FROM (SELECT quantile_cont(lotsizesquarefeet, [0.25, 0.75, 0.9995]) AS q, avg(lotsizesquarefeet) AS m, stddev_pop(lotsizesquarefeet) AS s FROM properties_2017)
UNION ALL
SELECT 'yearbuilt' AS column_name,
  coalesce((SELECT count(*) FILTER (WHERE yearbuilt < q[1] - 5 * (q[2] - q[1]) OR yearbuilt > q[2] + 5 * (q[2] - q[1])) FROM properties_2017), 0) AS iqr_outliers,
  coalesce((SELECT CASE WHEN s > 0 THEN count(*) FILTER (WHERE abs(yearbuilt - m) > 5 * s) ELSE 0 END FROM properties_2017), 0) AS zscore_outliers,
  coalesce((SELECT count(*) FILTER (WHERE yearbuilt > q[3]) FROM properties_2017), 0) AS percentile_outliers
FROM (SELECT quantile_cont(yearbuilt, [0.25, 0.75, 0.9995]) AS q, avg(yearbuilt) AS m, stddev_pop(yearbuilt) AS s FROM properties_2017)
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS column_name,
  coalesce((SELECT count(*) FILTER (WHERE structuretaxvaluedollarcnt < q[1] - 5 * (q[2] - q[1]) OR structuretaxvaluedollarcnt > q[2] + 5 * (q[2] - q[1])) FROM properties_2017), 0) AS iqr_outliers,
  coalesce((SELECT CASE WHEN s > 0 THEN count(*) FILTER (WHERE abs(structuretaxvaluedollarcnt - m) > 5 * s) ELSE 0 END FROM properties_2017), 0) AS zscore_outliers,
  coalesce((SELECT count(*) FILTER (WHERE structuretaxvaluedollarcnt > q[3]) FROM properties_2017), 0) AS percentile_outliers
FROM (SELECT quantile_cont(structuretaxvaluedollarcnt, [0.25, 0.75, 0.9995]) AS q, avg(structuretaxvaluedollarcnt) AS m, stddev_pop(structuretaxvaluedollarcnt) AS s FROM properties_2017)
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS column_name,
  coalesce((SELECT count(*) FILTER (WHERE landtaxvaluedollarcnt < q[1] - 5 * (q[2] - q[1]) OR landtaxvaluedollarcnt > q[2] + 5 * (q[2] - q[1])) FROM properties_2017), 0) AS iqr_outliers,
  coalesce((SELECT CASE WHEN s > 0 THEN count(*) FILTER (WHERE abs(landtaxvaluedollarcnt - m) > 5 * s) ELSE 0 END FROM properties_2017), 0) AS zscore_outliers,
  coalesce((SELECT count(*) FILTER (WHERE landtaxvaluedollarcnt > q[3]) FROM properties_2017), 0) AS percentile_outliers
FROM (SELECT quantile_cont(landtaxvaluedollarcnt, [0.25, 0.75, 0.9995]) AS q, avg(landtaxvaluedollarcnt) AS m, stddev_pop(landtaxvaluedollarcnt) AS s FROM properties_2017)
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name,
  coalesce((SELECT count(*) FILTER (WHERE taxvaluedollarcnt < q[1] - 5 * (q[2] - q[1]) OR taxvaluedollarcnt > q[2] + 5 * (q[2] - q[1])) FROM properties_2017), 0) AS iqr_outliers,
  coalesce((SELECT CASE WHEN s > 0 THEN count(*) FILTER (WHERE abs(taxvaluedollarcnt - m) > 5 * s) ELSE 0 END FROM properties_2017), 0) AS zscore_outliers,
  coalesce((SELECT count(*) FILTER (WHERE taxvaluedollarcnt > q[3]) FROM properties_2017), 0) AS percentile_outliers
FROM (SELECT quantile_cont(taxvaluedollarcnt, [0.25, 0.75, 0.9995]) AS q, avg(taxvaluedollarcnt) AS m, stddev_pop(taxvaluedollarcnt) AS s FROM properties_2017)
UNION ALL
SELECT 'taxamount' AS column_name,
  coalesce((SELECT count(*) FILTER (WHERE taxamount < q[1] - 5 * (q[2] - q[1]) OR taxamount > q[2] + 5 * (q[2] - q[1])) FROM properties_2017), 0) AS iqr_outliers,
  coalesce((SELECT CASE WHEN s > 0 THEN count(*) FILTER (WHERE abs(taxamount - m) > 5 * s) ELSE 0 END FROM properties_2017), 0) AS zscore_outliers,
  coalesce((SELECT count(*) FILTER (WHERE taxamount > q[3]) FROM properties_2017), 0) AS percentile_outliers
FROM (SELECT quantile_cont(taxamount, [0.25, 0.75, 0.9995]) AS q, avg(taxamount) AS m, stddev_pop(taxamount) AS s FROM properties_2017)
