-- Values outside strict 3 x IQR fences blanked per column; zero-IQR columns unchanged.
WITH q AS (
  SELECT quantile_cont(bathroomcnt, [0.25, 0.75]) AS a, quantile_cont(bedroomcnt, [0.25, 0.75]) AS b,
         quantile_cont(calculatedfinishedsquarefeet, [0.25, 0.75]) AS c, quantile_cont(lotsizesquarefeet, [0.25, 0.75]) AS d,
         quantile_cont(taxvaluedollarcnt, [0.25, 0.75]) AS e
  FROM properties_2017
)
SELECT id,
  CASE WHEN a[2] = a[1] OR (bathroomcnt > a[1] - 3 * (a[2] - a[1]) AND bathroomcnt < a[2] + 3 * (a[2] - a[1])) THEN bathroomcnt END AS bathroomcnt,
  CASE WHEN b[2] = b[1] OR (bedroomcnt > b[1] - 3 * (b[2] - b[1]) AND bedroomcnt < b[2] + 3 * (b[2] - b[1])) THEN bedroomcnt END AS bedroomcnt,
  CASE WHEN c[2] = c[1] OR (calculatedfinishedsquarefeet > c[1] - 3 * (c[2] - c[1]) AND calculatedfinishedsquarefeet < c[2] + 3 * (c[2] - c[1])) THEN calculatedfinishedsquarefeet END AS calculatedfinishedsquarefeet,
  CASE WHEN d[2] = d[1] OR (lotsizesquarefeet > d[1] - 3 * (d[2] - d[1]) AND lotsizesquarefeet < d[2] + 3 * (d[2] - d[1])) THEN lotsizesquarefeet END AS lotsizesquarefeet,
  CASE WHEN e[2] = e[1] OR (taxvaluedollarcnt > e[1] - 3 * (e[2] - e[1]) AND taxvaluedollarcnt < e[2] + 3 * (e[2] - e[1])) THEN taxvaluedollarcnt END AS taxvaluedollarcnt
FROM properties_2017, q
