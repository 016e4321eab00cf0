-- Five-number summary of taxamount / taxvaluedollarcnt per county.
SELECT fips, count(*) AS records, min(r) AS min, quantile_cont(r, 0.25) AS q1, quantile_cont(r, 0.5) AS median,
       quantile_cont(r, 0.75) AS q3, max(r) AS max
FROM (SELECT fips, taxamount / taxvaluedollarcnt AS r FROM properties_2017
      WHERE taxamount IS NOT NULL AND taxvaluedollarcnt IS NOT NULL AND taxvaluedollarcnt <> 0)
GROUP BY fips
