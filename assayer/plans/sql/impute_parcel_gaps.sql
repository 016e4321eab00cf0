-- Median fills for size, lot, year and structure value; mode fills (smallest on a tie) for city and zip.
WITH r AS (SELECT * FROM properties_2017 WHERE propertylandusetypeid = 261),
m AS (SELECT median(calculatedfinishedsquarefeet) a, median(lotsizesquarefeet) b, median(yearbuilt) c,
             median(structuretaxvaluedollarcnt) d FROM r),
city AS (SELECT regionidcity AS v FROM r WHERE regionidcity IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
zip AS (SELECT regionidzip AS v FROM r WHERE regionidzip IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT id, coalesce(calculatedfinishedsquarefeet, a) AS calculatedfinishedsquarefeet,
       coalesce(lotsizesquarefeet, b) AS lotsizesquarefeet, coalesce(yearbuilt, c) AS yearbuilt,
       coalesce(structuretaxvaluedollarcnt, d) AS structuretaxvaluedollarcnt,
       coalesce(regionidcity, (SELECT v FROM city)) AS regionidcity,
       coalesce(regionidzip, (SELECT v FROM zip)) AS regionidzip
FROM r, m
