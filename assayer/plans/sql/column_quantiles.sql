-- Exact interpolated quantiles of the size, value and age columns.
WITH v AS (
  SELECT 'calculatedfinishedsquarefeet' AS column_name, calculatedfinishedsquarefeet AS x FROM properties_2017
  UNION ALL SELECT 'lotsizesquarefeet', lotsizesquarefeet FROM properties_2017
  UNION ALL SELECT 'taxvaluedollarcnt', taxvaluedollarcnt FROM properties_2017
  UNION ALL SELECT 'taxamount', taxamount FROM properties_2017
  UNION ALL SELECT 'yearbuilt', yearbuilt FROM properties_2017
), q AS (
  SELECT column_name, quantile_cont(x, [0.25, 0.5, 0.75, 0.9995]) AS qs FROM v GROUP BY column_name
)
SELECT column_name, [0.25e0, 0.5e0, 0.75e0, 0.9995e0][i] AS p, qs[i] AS value
FROM q, range(1, 5) t(i)
