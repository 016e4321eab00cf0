-- Complete single-family records strictly inside every nonzero-IQR 3 x IQR fence.
WITH r AS (
  SELECT * FROM properties_2017
  WHERE propertylandusetypeid = 261 AND bathroomcnt IS NOT NULL AND bedroomcnt IS NOT NULL
    AND calculatedfinishedsquarefeet IS NOT NULL AND lotsizesquarefeet IS NOT NULL AND yearbuilt IS NOT NULL
    AND taxvaluedollarcnt IS NOT NULL AND taxamount IS NOT NULL
), q AS (
  SELECT quantile_cont(bathroomcnt, [0.25, 0.75]) AS a, quantile_cont(bedroomcnt, [0.25, 0.75]) AS b,
         quantile_cont(calculatedfinishedsquarefeet, [0.25, 0.75]) AS c, quantile_cont(lotsizesquarefeet, [0.25, 0.75]) AS d,
         quantile_cont(yearbuilt, [0.25, 0.75]) AS e, quantile_cont(taxvaluedollarcnt, [0.25, 0.75]) AS f,
         quantile_cont(taxamount, [0.25, 0.75]) AS g
  FROM r
)
SELECT id, parcelid FROM r, q
WHERE (a[2] = a[1] OR (bathroomcnt > a[1] - 3 * (a[2] - a[1]) AND bathroomcnt < a[2] + 3 * (a[2] - a[1])))
  AND (b[2] = b[1] OR (bedroomcnt > b[1] - 3 * (b[2] - b[1]) AND bedroomcnt < b[2] + 3 * (b[2] - b[1])))
  AND (c[2] = c[1] OR (calculatedfinishedsquarefeet > c[1] - 3 * (c[2] - c[1]) AND calculatedfinishedsquarefeet < c[2] + 3 * (c[2] - c[1])))
  AND (d[2] = d[1] OR (lotsizesquarefeet > d[1] - 3 * (d[2] - d[1]) AND lotsizesquarefeet < d[2] + 3 * (d[2] - d[1])))
  AND (e[2] = e[1] OR (yearbuilt > e[1] - 3 * (e[2] - e[1]) AND yearbuilt < e[2] + 3 * (e[2] - e[1])))
  AND (f[2] = f[1] OR (taxvaluedollarcnt > f[1] - 3 * (f[2] - f[1]) AND taxvaluedollarcnt < f[2] + 3 * (f[2] - f[1])))
  AND (g[2] = g[1] OR (taxamount > g[1] - 3 * (g[2] - g[1]) AND taxamount < g[2] + 3 * (g[2] - g[1])))
