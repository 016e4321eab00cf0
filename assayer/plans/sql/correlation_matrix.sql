-- Pearson r of every ordered pair of the main numeric columns over rows where both are present.
SELECT 'bathroomcnt' AS x, 'bathroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(bathroomcnt) > 0 AND var_pop(bathroomcnt) > 0 THEN 1e0 END AS r FROM properties_2017 WHERE bathroomcnt IS NOT NULL AND bathroomcnt IS NOT NULL
UNION ALL
SELECT 'bathroomcnt' AS x, 'bedroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(bathroomcnt) > 0 AND var_pop(bedroomcnt) > 0 THEN greatest(-1e0, least(1e0, corr(bathroomcnt, bedroomcnt))) END AS r FROM properties_2017 WHERE bathroomcnt IS NOT NULL AND bedroomcnt IS NOT NULL
UNION ALL
SELECT 'bathroomcnt' AS x, 'calculatedfinishedsquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(bathroomcnt) > 0 AND var_pop(calculatedfinishedsquarefeet) > 0 THEN greatest(-1e0, least(1e0, corr(bathroomcnt, calculatedfinishedsquarefeet))) END AS r FROM properties_2017 WHERE bathroomcnt IS NOT NULL AND calculatedfinishedsquarefeet IS NOT NULL
UNION ALL
SELECT 'bathroomcnt' AS x, 'lotsizesquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(bathroomcnt) > 0 AND var_pop(lotsizesquarefeet) > 0 THEN greatest(-1e0, least(1e0, corr(bathroomcnt, lotsizesquarefeet))) END AS r FROM properties_2017 WHERE bathroomcnt IS NOT NULL AND lotsizesquarefeet IS NOT NULL
UNION ALL
SELECT 'bathroomcnt' AS x, 'yearbuilt' AS y, CASE WHEN count(*) >= 2 AND var_pop(bathroomcnt) > 0 AND var_pop(yearbuilt) > 0 THEN greatest(-1e0, least(1e0, corr(bathroomcnt, yearbuilt))) END AS r FROM properties_2017 WHERE bathroomcnt IS NOT NULL AND yearbuilt IS NOT NULL
UNION ALL
SELECT 'bathroomcnt' AS x, 'latitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(bathroomcnt) > 0 AND var_pop(latitude) > 0 THEN greatest(-1e0, least(1e0, corr(bathroomcnt, latitude))) END AS r FROM properties_2017 WHERE bathroomcnt IS NOT NULL AND latitude IS NOT NULL
UNION ALL
SELECT 'bathroomcnt' AS x, 'longitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(bathroomcnt) > 0 AND var_pop(longitude) > 0 THEN greatest(-1e0, least(1e0, corr(bathroomcnt, longitude))) END AS r FROM properties_2017 WHERE bathroomcnt IS NOT NULL AND longitude IS NOT NULL
UNION ALL
SELECT 'bathroomcnt' AS x, 'structuretaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(bathroomcnt) > 0 AND var_pop(structuretaxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(bathroomcnt, structuretaxvaluedollarcnt))) END AS r FROM properties_2017 WHERE bathroomcnt IS NOT NULL AND structuretaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'bathroomcnt' AS x, 'landtaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(bathroomcnt) > 0 AND var_pop(landtaxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(bathroomcnt, landtaxvaluedollarcnt))) END AS r FROM properties_2017 WHERE bathroomcnt IS NOT NULL AND landtaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'bathroomcnt' AS x, 'taxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(bathroomcnt) > 0 AND var_pop(taxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(bathroomcnt, taxvaluedollarcnt))) END AS r FROM properties_2017 WHERE bathroomcnt IS NOT NULL AND taxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'bathroomcnt' AS x, 'taxamount' AS y, CASE WHEN count(*) >= 2 AND var_pop(bathroomcnt) > 0 AND var_pop(taxamount) > 0 THEN greatest(-1e0, least(1e0, corr(bathroomcnt, taxamount))) END AS r FROM properties_2017 WHERE bathroomcnt IS NOT NULL AND taxamount IS NOT NULL
UNION ALL
SELECT 'bedroomcnt' AS x, 'bathroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(bedroomcnt) > 0 AND var_pop(bathroomcnt) > 0 THEN greatest(-1e0, least(1e0, corr(bedroomcnt, bathroomcnt))) END AS r FROM properties_2017 WHERE bedroomcnt IS NOT NULL AND bathroomcnt IS NOT NULL
UNION ALL
SELECT 'bedroomcnt' AS x, 'bedroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(bedroomcnt) > 0 AND var_pop(bedroomcnt) > 0 THEN 1e0 END AS r FROM properties_2017 WHERE bedroomcnt IS NOT NULL AND bedroomcnt IS NOT NULL
UNION ALL
SELECT 'bedroomcnt' AS x, 'calculatedfinishedsquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(bedroomcnt) > 0 AND var_pop(calculatedfinishedsquarefeet) > 0 THEN greatest(-1e0, least(1e0, corr(bedroomcnt, calculatedfinishedsquarefeet))) END AS r FROM properties_2017 WHERE bedroomcnt IS NOT NULL AND calculatedfinishedsquarefeet IS NOT NULL
UNION ALL
SELECT 'bedroomcnt' AS x, 'lotsizesquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(bedroomcnt) > 0 AND var_pop(lotsizesquarefeet) > 0 THEN greatest(-1e0, least(1e0, corr(bedroomcnt, lotsizesquarefeet))) END AS r FROM properties_2017 WHERE bedroomcnt IS NOT NULL AND lotsizesquarefeet IS NOT NULL
UNION ALL
SELECT 'bedroomcnt' AS x, 'yearbuilt' AS y, CASE WHEN count(*) >= 2 AND var_pop(bedroomcnt) > 0 AND var_pop(yearbuilt) > 0 THEN greatest(-1e0, least(1e0, corr(bedroomcnt, yearbuilt))) END AS r FROM properties_2017 WHERE bedroomcnt IS NOT NULL AND yearbuilt IS NOT NULL
UNION ALL
SELECT 'bedroomcnt' AS x, 'latitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(bedroomcnt) > 0 AND var_pop(latitude) > 0 THEN greatest(-1e0, least(1e0, corr(bedroomcnt, latitude))) END AS r FROM properties_2017 WHERE bedroomcnt IS NOT NULL AND latitude IS NOT NULL
UNION ALL
SELECT 'bedroomcnt' AS x, 'longitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(bedroomcnt) > 0 AND var_pop(longitude) > 0 THEN greatest(-1e0, least(1e0, corr(bedroomcnt, longitude))) END AS r FROM properties_2017 WHERE bedroomcnt IS NOT NULL AND longitude IS NOT NULL
UNION ALL
SELECT 'bedroomcnt' AS x, 'structuretaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(bedroomcnt) > 0 AND var_pop(structuretaxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(bedroomcnt, structuretaxvaluedollarcnt))) END AS r FROM properties_2017 WHERE bedroomcnt IS NOT NULL AND structuretaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'bedroomcnt' AS x, 'landtaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(bedroomcnt) > 0 AND var_pop(landtaxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(bedroomcnt, landtaxvaluedollarcnt))) END AS r FROM properties_2017 WHERE bedroomcnt IS NOT NULL AND landtaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'bedroomcnt' AS x, 'taxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(bedroomcnt) > 0 AND var_pop(taxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(bedroomcnt, taxvaluedollarcnt))) END AS r FROM properties_2017 WHERE bedroomcnt IS NOT NULL AND taxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'bedroomcnt' AS x, 'taxamount' AS y, CASE WHEN count(*) >= 2 AND var_pop(bedroomcnt) > 0 AND var_pop(taxamount) > 0 THEN greatest(-1e0, least(1e0, corr(bedroomcnt, taxamount))) END AS r FROM properties_2017 WHERE bedroomcnt IS NOT NULL AND taxamount IS NOT NULL
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS x, 'bathroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(calculatedfinishedsquarefeet) > 0 AND var_pop(bathroomcnt) > 0 THEN greatest(-1e0, least(1e0, corr(calculatedfinishedsquarefeet, bathroomcnt))) END AS r FROM properties_2017 WHERE calculatedfinishedsquarefeet IS NOT NULL AND bathroomcnt IS NOT NULL
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS x, 'bedroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(calculatedfinishedsquarefeet) > 0 AND var_pop(bedroomcnt) > 0 THEN greatest(-1e0, least(1e0, corr(calculatedfinishedsquarefeet, bedroomcnt))) END AS r FROM properties_2017 WHERE calculatedfinishedsquarefeet IS NOT NULL AND bedroomcnt IS NOT NULL
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS x, 'calculatedfinishedsquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(calculatedfinishedsquarefeet) > 0 AND var_pop(calculatedfinishedsquarefeet) > 0 THEN 1e0 END AS r FROM properties_2017 WHERE calculatedfinishedsquarefeet IS NOT NULL AND calculatedfinishedsquarefeet IS NOT NULL
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS x, 'lotsizesquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(calculatedfinishedsquarefeet) > 0 AND var_pop(lotsizesquarefeet) > 0 THEN greatest(-1e0, least(1e0, corr(calculatedfinishedsquarefeet, lotsizesquarefeet))) END AS r FROM properties_2017 WHERE calculatedfinishedsquarefeet IS NOT NULL AND lotsizesquarefeet IS NOT NULL
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS x, 'yearbuilt' AS y, CASE WHEN count(*) >= 2 AND var_pop(calculatedfinishedsquarefeet) > 0 AND var_pop(yearbuilt) > 0 THEN greatest(-1e0, least(1e0, corr(calculatedfinishedsquarefeet, yearbuilt))) END AS r FROM properties_2017 WHERE calculatedfinishedsquarefeet IS NOT NULL AND yearbuilt IS NOT NULL
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS x, 'latitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(calculatedfinishedsquarefeet) > 0 AND var_pop(latitude) > 0 THEN greatest(-1e0, least(1e0, corr(calculatedfinishedsquarefeet, latitude))) END AS r FROM properties_2017 WHERE calculatedfinishedsquarefeet IS NOT NULL AND latitude IS NOT NULL
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS x, 'longitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(calculatedfinishedsquarefeet) > 0 AND var_pop(longitude) > 0 THEN greatest(-1e0, least(1e0, corr(calculatedfinishedsquarefeet, longitude))) END AS r FROM properties_2017 WHERE calculatedfinishedsquarefeet IS NOT NULL AND longitude IS NOT NULL
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS x, 'structuretaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(calculatedfinishedsquarefeet) > 0 AND var_pop(structuretaxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(calculatedfinishedsquarefeet, structuretaxvaluedollarcnt))) END AS r FROM properties_2017 WHERE calculatedfinishedsquarefeet IS NOT NULL AND structuretaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS x, 'landtaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(calculatedfinishedsquarefeet) > 0 AND var_pop(landtaxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(calculatedfinishedsquarefeet, landtaxvaluedollarcnt))) END AS r FROM properties_2017 WHERE calculatedfinishedsquarefeet IS NOT NULL AND landtaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS x, 'taxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(calculatedfinishedsquarefeet) > 0 AND var_pop(taxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(calculatedfinishedsquarefeet, taxvaluedollarcnt))) END AS r FROM properties_2017 WHERE calculatedfinishedsquarefeet IS NOT NULL AND taxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS x, 'taxamount' AS y, CASE WHEN count(*) >= 2 AND var_pop(calculatedfinishedsquarefeet) > 0 AND var_pop(taxamount) > 0 THEN greatest(-1e0, least(1e0, corr(calculatedfinishedsquarefeet, taxamount))) END AS r FROM properties_2017 WHERE calculatedfinishedsquarefeet IS NOT NULL AND taxamount IS NOT NULL
UNION ALL
SELECT 'lotsizesquarefeet' AS x, 'bathroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(lotsizesquarefeet) > 0 AND var_pop(bathroomcnt) > 0 THEN greatest(-1e0, least(1e0, corr(lotsizesquarefeet, bathroomcnt))) END AS r FROM properties_2017 WHERE lotsizesquarefeet IS NOT NULL AND bathroomcnt IS NOT NULL
UNION ALL
SELECT 'lotsizesquarefeet' AS x, 'bedroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(lotsizesquarefeet) > 0 AND var_pop(bedroomcnt) > 0 THEN greatest(-1e0, least(1e0, corr(lotsizesquarefeet, bedroomcnt))) END AS r FROM properties_2017 WHERE lotsizesquarefeet IS NOT NULL AND bedroomcnt IS NOT NULL
UNION ALL
SELECT 'lotsizesquarefeet' AS x, 'calculatedfinishedsquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(lotsizesquarefeet) > 0 AND var_pop(calculatedfinishedsquarefeet) > 0 THEN greatest(-1e0, least(1e0, corr(lotsizesquarefeet, calculatedfinishedsquarefeet))) END AS r FROM properties_2017 WHERE lotsizesquarefeet IS NOT NULL AND calculatedfinishedsquarefeet IS NOT NULL
UNION ALL
SELECT 'lotsizesquarefeet' AS x, 'lotsizesquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(lotsizesquarefeet) > 0 AND var_pop(lotsizesquarefeet) > 0 THEN 1e0 END AS r FROM properties_2017 WHERE lotsizesquarefeet IS NOT NULL AND lotsizesquarefeet IS NOT NULL
UNION ALL
SELECT 'lotsizesquarefeet' AS x, 'yearbuilt' AS y, CASE WHEN count(*) >= 2 AND var_pop(lotsizesquarefeet) > 0 AND var_pop(yearbuilt) > 0 THEN greatest(-1e0, least(1e0, corr(lotsizesquarefeet, yearbuilt))) END AS r FROM properties_2017 WHERE lotsizesquarefeet IS NOT NULL AND yearbuilt IS NOT NULL
UNION ALL
SELECT 'lotsizesquarefeet' AS x, 'latitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(lotsizesquarefeet) > 0 AND var_pop(latitude) > 0 THEN greatest(-1e0, least(1e0, corr(lotsizesquarefeet, latitude))) END AS r FROM properties_2017 WHERE lotsizesquarefeet IS NOT NULL AND latitude IS NOT NULL
UNION ALL
SELECT 'lotsizesquarefeet' AS x, 'longitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(lotsizesquarefeet) > 0 AND var_pop(longitude) > 0 THEN greatest(-1e0, least(1e0, corr(lotsizesquarefeet, longitude))) END AS r FROM properties_2017 WHERE lotsizesquarefeet IS NOT NULL AND longitude IS NOT NULL
UNION ALL
SELECT 'lotsizesquarefeet' AS x, 'structuretaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(lotsizesquarefeet) > 0 AND var_pop(structuretaxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(lotsizesquarefeet, structuretaxvaluedollarcnt))) END AS r FROM properties_2017 WHERE lotsizesquarefeet IS NOT NULL AND structuretaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'lotsizesquarefeet' AS x, 'landtaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(lotsizesquarefeet) > 0 AND var_pop(landtaxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(lotsizesquarefeet, landtaxvaluedollarcnt))) END AS r FROM properties_2017 WHERE lotsizesquarefeet IS NOT NULL AND landtaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'lotsizesquarefeet' AS x, 'taxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(lotsizesquarefeet) > 0 AND var_pop(taxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(lotsizesquarefeet, taxvaluedollarcnt))) END AS r FROM properties_2017 WHERE lotsizesquarefeet IS NOT NULL AND taxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'lotsizesquarefeet' AS x, 'taxamount' AS y, CASE WHEN count(*) >= 2 AND var_pop(lotsizesquarefeet) > 0 AND var_pop(taxamount) > 0 THEN greatest(-1e0, least(1e0, corr(lotsizesquarefeet, taxamount))) END AS r FROM properties_2017 WHERE lotsizesquarefeet IS NOT NULL AND taxamount IS NOT NULL
UNION ALL
SELECT 'yearbuilt' AS x, 'bathroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(yearbuilt) > 0 AND var_pop(bathroomcnt) > 0 THEN greatest(-1e0, least(1e0, corr(yearbuilt, bathroomcnt))) END AS r FROM properties_2017 WHERE yearbuilt IS NOT NULL AND bathroomcnt IS NOT NULL
UNION ALL
SELECT 'yearbuilt' AS x, 'bedroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(yearbuilt) > 0 AND var_pop(bedroomcnt) > 0 THEN greatest(-1e0, least(1e0, corr(yearbuilt, bedroomcnt))) END AS r FROM properties_2017 WHERE yearbuilt IS NOT NULL AND bedroomcnt IS NOT NULL
UNION ALL
SELECT 'yearbuilt' AS x, 'calculatedfinishedsquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(yearbuilt) > 0 AND var_pop(calculatedfinishedsquarefeet) > 0 THEN greatest(-1e0, least(1e0, corr(yearbuilt, calculatedfinishedsquarefeet))) END AS r FROM properties_2017 WHERE yearbuilt IS NOT NULL AND calculatedfinishedsquarefeet IS NOT NULL
UNION ALL
SELECT 'yearbuilt' AS x, 'lotsizesquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(yearbuilt) > 0 AND var_pop(lotsizesquarefeet) > 0 THEN greatest(-1e0, least(1e0, corr(yearbuilt, lotsizesquarefeet))) END AS r FROM properties_2017 WHERE yearbuilt IS NOT NULL AND lotsizesquarefeet IS NOT NULL
UNION ALL
SELECT 'yearbuilt' AS x, 'yearbuilt' AS y, CASE WHEN count(*) >= 2 AND var_pop(yearbuilt) > 0 AND var_pop(yearbuilt) > 0 THEN 1e0 END AS r FROM properties_2017 WHERE yearbuilt IS NOT NULL AND yearbuilt IS NOT NULL
UNION ALL
SELECT 'yearbuilt' AS x, 'latitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(yearbuilt) > 0 AND var_pop(latitude) > 0 THEN greatest(-1e0, least(1e0, corr(yearbuilt, latitude))) END AS r FROM properties_2017 WHERE yearbuilt IS NOT NULL AND latitude IS NOT NULL
UNION ALL
SELECT 'yearbuilt' AS x, 'longitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(yearbuilt) > 0 AND var_pop(longitude) > 0 THEN greatest(-1e0, least(1e0, corr(yearbuilt, longitude))) END AS r FROM properties_2017 WHERE yearbuilt IS NOT NULL AND longitude IS NOT NULL
UNION ALL
SELECT 'yearbuilt' AS x, 'structuretaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(yearbuilt) > 0 AND var_pop(structuretaxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(yearbuilt, structuretaxvaluedollarcnt))) END AS r FROM properties_2017 WHERE yearbuilt IS NOT NULL AND structuretaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'yearbuilt' AS x, 'landtaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(yearbuilt) > 0 AND var_pop(landtaxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(yearbuilt, landtaxvaluedollarcnt))) END AS r FROM properties_2017 WHERE yearbuilt IS NOT NULL AND landtaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'yearbuilt' AS x, 'taxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(yearbuilt) > 0 AND var_pop(taxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(yearbuilt, taxvaluedollarcnt))) END AS r FROM properties_2017 WHERE yearbuilt IS NOT NULL AND taxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'yearbuilt' AS x, 'taxamount' AS y, CASE WHEN count(*) >= 2 AND var_pop(yearbuilt) > 0 AND var_pop(taxamount) > 0 THEN greatest(-1e0, least(1e0, corr(yearbuilt, taxamount))) END AS r FROM properties_2017 WHERE yearbuilt IS NOT NULL AND taxamount IS NOT NULL
UNION ALL
SELECT 'latitude' AS x, 'bathroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(latitude) > 0 AND var_pop(bathroomcnt) > 0 THEN greatest(-1e0, least(1e0, corr(latitude, bathroomcnt))) END AS r FROM properties_2017 WHERE latitude IS NOT NULL AND bathroomcnt IS NOT NULL
UNION ALL
SELECT 'latitude' AS x, 'bedroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(latitude) > 0 AND var_pop(bedroomcnt) > 0 THEN greatest(-1e0, least(1e0, corr(latitude, bedroomcnt))) END AS r FROM properties_2017 WHERE latitude IS NOT NULL AND bedroomcnt IS NOT NULL
UNION ALL
SELECT 'latitude' AS x, 'calculatedfinishedsquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(latitude) > 0 AND var_pop(calculatedfinishedsquarefeet) > 0 THEN greatest(-1e0, least(1e0, corr(latitude, calculatedfinishedsquarefeet))) END AS r FROM properties_2017 WHERE latitude IS NOT NULL AND calculatedfinishedsquarefeet IS NOT NULL
UNION ALL
SELECT 'latitude' AS x, 'lotsizesquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(latitude) > 0 AND var_pop(lotsizesquarefeet) > 0 THEN greatest(-1e0, least(1e0, corr(latitude, lotsizesquarefeet))) END AS r FROM properties_2017 WHERE latitude IS NOT NULL AND lotsizesquarefeet IS NOT NULL
UNION ALL
SELECT 'latitude' AS x, 'yearbuilt' AS y, CASE WHEN count(*) >= 2 AND var_pop(latitude) > 0 AND var_pop(yearbuilt) > 0 THEN greatest(-1e0, least(1e0, corr(latitude, yearbuilt))) END AS r FROM properties_2017 WHERE latitude IS NOT NULL AND yearbuilt IS NOT NULL
UNION ALL
SELECT 'latitude' AS x, 'latitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(latitude) > 0 AND var_pop(latitude) > 0 THEN 1e0 END AS r FROM properties_2017 WHERE latitude IS NOT NULL AND latitude IS NOT NULL
UNION ALL
SELECT 'latitude' AS x, 'longitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(latitude) > 0 AND var_pop(longitude) > 0 THEN greatest(-1e0, least(1e0, corr(latitude, longitude))) END AS r FROM properties_2017 WHERE latitude IS NOT NULL AND longitude IS NOT NULL
UNION ALL
SELECT 'latitude' AS x, 'structuretaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(latitude) > 0 AND var_pop(structuretaxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(latitude, structuretaxvaluedollarcnt))) END AS r FROM properties_2017 WHERE latitude IS NOT NULL AND structuretaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'latitude' AS x, 'landtaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(latitude) > 0 AND var_pop(landtaxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(latitude, landtaxvaluedollarcnt))) END AS r FROM properties_2017 WHERE latitude IS NOT NULL AND landtaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'latitude' AS x, 'taxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(latitude) > 0 AND var_pop(taxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(latitude, taxvaluedollarcnt))) END AS r FROM properties_2017 WHERE latitude IS NOT NULL AND taxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'latitude' AS x, 'taxamount' AS y, CASE WHEN count(*) >= 2 AND var_pop(latitude) > 0 AND var_pop(taxamount) > 0 THEN greatest(-1e0, least(1e0, corr(latitude, taxamount))) END AS r FROM properties_2017 WHERE latitude IS NOT NULL AND taxamount IS NOT NULL
UNION ALL
SELECT 'longitude' AS x, 'bathroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(longitude) > 0 AND var_pop(bathroomcnt) > 0 THEN greatest(-1e0, least(1e0, corr(longitude, bathroomcnt))) END AS r FROM properties_2017 WHERE longitude IS NOT NULL AND bathroomcnt IS NOT NULL
UNION ALL
SELECT 'longitude' AS x, 'bedroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(longitude) > 0 AND var_pop(bedroomcnt) > 0 THEN greatest(-1e0, least(1e0, corr(longitude, bedroomcnt))) END AS r FROM properties_2017 WHERE longitude IS NOT NULL AND bedroomcnt IS NOT NULL
UNION ALL
SELECT 'longitude' AS x, 'calculatedfinishedsquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(longitude) > 0 AND var_pop(calculatedfinishedsquarefeet) > 0 THEN greatest(-1e0, least(1e0, corr(longitude, calculatedfinishedsquarefeet))) END AS r FROM properties_2017 WHERE longitude IS NOT NULL AND calculatedfinishedsquarefeet IS NOT NULL
UNION ALL
SELECT 'longitude' AS x, 'lotsizesquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(longitude) > 0 AND var_pop(lotsizesquarefeet) > 0 THEN greatest(-1e0, least(1e0, corr(longitude, lotsizesquarefeet))) END AS r FROM properties_2017 WHERE longitude IS NOT NULL AND lotsizesquarefeet IS NOT NULL
UNION ALL
SELECT 'longitude' AS x, 'yearbuilt' AS y, CASE WHEN count(*) >= 2 AND var_pop(longitude) > 0 AND var_pop(yearbuilt) > 0 THEN greatest(-1e0, least(1e0, corr(longitude, yearbuilt))) END AS r FROM properties_2017 WHERE longitude IS NOT NULL AND yearbuilt IS NOT NULL
UNION ALL
SELECT 'longitude' AS x, 'latitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(longitude) > 0 AND var_pop(latitude) > 0 THEN greatest(-1e0, least(1e0, corr(longitude, latitude))) END AS r FROM properties_2017 WHERE longitude IS NOT NULL AND latitude IS NOT NULL
UNION ALL
SELECT 'longitude' AS x, 'longitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(longitude) > 0 AND var_pop(longitude) > 0 THEN 1e0 END AS r FROM properties_2017 WHERE longitude IS NOT NULL AND longitude IS NOT NULL
UNION ALL
SELECT 'longitude' AS x, 'structuretaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(longitude) > 0 AND var_pop(structuretaxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(longitude, structuretaxvaluedollarcnt))) END AS r FROM properties_2017 WHERE longitude IS NOT NULL AND structuretaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'longitude' AS x, 'landtaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(longitude) > 0 AND var_pop(landtaxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(longitude, landtaxvaluedollarcnt))) END AS r FROM properties_2017 WHERE longitude IS NOT NULL AND landtaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'longitude' AS x, 'taxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(longitude) > 0 AND var_pop(taxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(longitude, taxvaluedollarcnt))) END AS r FROM properties_2017 WHERE longitude IS NOT NULL AND taxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'longitude' AS x, 'taxamount' AS y, CASE WHEN count(*) >= 2 AND var_pop(longitude) > 0 AND var_pop(taxamount) > 0 THEN greatest(-1e0, least(1e0, corr(longitude, taxamount))) END AS r FROM properties_2017 WHERE longitude IS NOT NULL AND taxamount IS NOT NULL
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS x, 'bathroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(structuretaxvaluedollarcnt) > 0 AND var_pop(bathroomcnt) > 0 THEN greatest(-1e0, least(1e0, corr(structuretaxvaluedollarcnt, bathroomcnt))) END AS r FROM properties_2017 WHERE structuretaxvaluedollarcnt IS NOT NULL AND bathroomcnt IS NOT NULL
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS x, 'bedroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(structuretaxvaluedollarcnt) > 0 AND var_pop(bedroomcnt) > 0 THEN greatest(-1e0, least(1e0, corr(structuretaxvaluedollarcnt, bedroomcnt))) END AS r FROM properties_2017 WHERE structuretaxvaluedollarcnt IS NOT NULL AND bedroomcnt IS NOT NULL
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS x, 'calculatedfinishedsquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(structuretaxvaluedollarcnt) > 0 AND var_pop(calculatedfinishedsquarefeet) > 0 THEN greatest(-1e0, least(1e0, corr(structuretaxvaluedollarcnt, calculatedfinishedsquarefeet))) END AS r FROM properties_2017 WHERE structuretaxvaluedollarcnt IS NOT NULL AND calculatedfinishedsquarefeet IS NOT NULL
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS x, 'lotsizesquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(structuretaxvaluedollarcnt) > 0 AND var_pop(lotsizesquarefeet) > 0 THEN greatest(-1e0, least(1e0, corr(structuretaxvaluedollarcnt, lotsizesquarefeet))) END AS r FROM properties_2017 WHERE structuretaxvaluedollarcnt IS NOT NULL AND lotsizesquarefeet IS NOT NULL
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS x, 'yearbuilt' AS y, CASE WHEN count(*) >= 2 AND var_pop(structuretaxvaluedollarcnt) > 0 AND var_pop(yearbuilt) > 0 THEN greatest(-1e0, least(1e0, corr(structuretaxvaluedollarcnt, yearbuilt))) END AS r FROM properties_2017 WHERE structuretaxvaluedollarcnt IS NOT NULL AND yearbuilt IS NOT NULL
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS x, 'latitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(structuretaxvaluedollarcnt) > 0 AND var_pop(latitude) > 0 THEN greatest(-1e0, least(1e0, corr(structuretaxvaluedollarcnt, latitude))) END AS r FROM properties_2017 WHERE structuretaxvaluedollarcnt IS NOT NULL AND latitude IS NOT NULL
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS x, 'longitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(structuretaxvaluedollarcnt) > 0 AND var_pop(longitude) > 0 THEN greatest(-1e0, least(1e0, corr(structuretaxvaluedollarcnt, longitude))) END AS r FROM properties_2017 WHERE structuretaxvaluedollarcnt IS NOT NULL AND longitude IS NOT NULL
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS x, 'structuretaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(structuretaxvaluedollarcnt) > 0 AND var_pop(structuretaxvaluedollarcnt) > 0 THEN 1e0 END AS r FROM properties_2017 WHERE structuretaxvaluedollarcnt IS NOT NULL AND structuretaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS x, 'landtaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(structuretaxvaluedollarcnt) > 0 AND var_pop(landtaxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(structuretaxvaluedollarcnt, landtaxvaluedollarcnt))) END AS r FROM properties_2017 WHERE structuretaxvaluedollarcnt IS NOT NULL AND landtaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS x, 'taxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(structuretaxvaluedollarcnt) > 0 AND var_pop(taxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(structuretaxvaluedollarcnt, taxvaluedollarcnt))) END AS r FROM properties_2017 WHERE structuretaxvaluedollarcnt IS NOT NULL AND taxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS x, 'taxamount' AS y, CASE WHEN count(*) >= 2 AND var_pop(structuretaxvaluedollarcnt) > 0 AND var_pop(taxamount) > 0 THEN greatest(-1e0, least(1e0, corr(structuretaxvaluedollarcnt, taxamount))) END AS r FROM properties_2017 WHERE structuretaxvaluedollarcnt IS NOT NULL AND taxamount IS NOT NULL
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS x, 'bathroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(landtaxvaluedollarcnt) > 0 AND var_pop(bathroomcnt) > 0 THEN greatest(-1e0, least(1e0, corr(landtaxvaluedollarcnt, bathroomcnt))) END AS r FROM properties_2017 WHERE landtaxvaluedollarcnt IS NOT NULL AND bathroomcnt IS NOT NULL
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS x, 'bedroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(landtaxvaluedollarcnt) > 0 AND var_pop(bedroomcnt) > 0 THEN greatest(-1e0, least(1e0, corr(landtaxvaluedollarcnt, bedroomcnt))) END AS r FROM properties_2017 WHERE landtaxvaluedollarcnt IS NOT NULL AND bedroomcnt IS NOT NULL
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS x, 'calculatedfinishedsquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(landtaxvaluedollarcnt) > 0 AND var_pop(calculatedfinishedsquarefeet) > 0 THEN greatest(-1e0, least(1e0, corr(landtaxvaluedollarcnt, calculatedfinishedsquarefeet))) END AS r FROM properties_2017 WHERE landtaxvaluedollarcnt IS NOT NULL AND calculatedfinishedsquarefeet IS NOT NULL
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS x, 'lotsizesquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(landtaxvaluedollarcnt) > 0 AND var_pop(lotsizesquarefeet) > 0 THEN greatest(-1e0, least(1e0, corr(landtaxvaluedollarcnt, lotsizesquarefeet))) END AS r FROM properties_2017 WHERE landtaxvaluedollarcnt IS NOT NULL AND lotsizesquarefeet IS NOT NULL
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS x, 'yearbuilt' AS y, CASE WHEN count(*) >= 2 AND var_pop(landtaxvaluedollarcnt) > 0 AND var_pop(yearbuilt) > 0 THEN greatest(-1e0, least(1e0, corr(landtaxvaluedollarcnt, yearbuilt))) END AS r FROM properties_2017 WHERE landtaxvaluedollarcnt IS NOT NULL AND yearbuilt IS NOT NULL
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS x, 'latitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(landtaxvaluedollarcnt) > 0 AND var_pop(latitude) > 0 THEN greatest(-1e0, least(1e0, corr(landtaxvaluedollarcnt, latitude))) END AS r FROM properties_2017 WHERE landtaxvaluedollarcnt IS NOT NULL AND latitude IS NOT NULL
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS x, 'longitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(landtaxvaluedollarcnt) > 0 AND var_pop(longitude) > 0 THEN greatest(-1e0, least(1e0, corr(landtaxvaluedollarcnt, longitude))) END AS r FROM properties_2017 WHERE landtaxvaluedollarcnt IS NOT NULL AND longitude IS NOT NULL
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS x, 'structuretaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(landtaxvaluedollarcnt) > 0 AND var_pop(structuretaxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(landtaxvaluedollarcnt, structuretaxvaluedollarcnt))) END AS r FROM properties_2017 WHERE landtaxvaluedollarcnt IS NOT NULL AND structuretaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS x, 'landtaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(landtaxvaluedollarcnt) > 0 AND var_pop(landtaxvaluedollarcnt) > 0 THEN 1e0 END AS r FROM properties_2017 WHERE landtaxvaluedollarcnt IS NOT NULL AND landtaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS x, 'taxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(landtaxvaluedollarcnt) > 0 AND var_pop(taxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(landtaxvaluedollarcnt, taxvaluedollarcnt))) END AS r FROM properties_2017 WHERE landtaxvaluedollarcnt IS NOT NULL AND taxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS x, 'taxamount' AS y, CASE WHEN count(*) >= 2 AND var_pop(landtaxvaluedollarcnt) > 0 AND var_pop(taxamount) > 0 THEN greatest(-1e0, least(1e0, corr(landtaxvaluedollarcnt, taxamount))) END AS r FROM properties_2017 WHERE landtaxvaluedollarcnt IS NOT NULL AND taxamount IS NOT NULL
UNION ALL
SELECT 'taxvaluedollarcnt' AS x, 'bathroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxvaluedollarcnt) > 0 AND var_pop(bathroomcnt) > 0 THEN greatest(-1e0, least(1e0, corr(taxvaluedollarcnt, bathroomcnt))) END AS r FROM properties_2017 WHERE taxvaluedollarcnt IS NOT NULL AND bathroomcnt IS NOT NULL
UNION ALL
SELECT 'taxvaluedollarcnt' AS x, 'bedroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxvaluedollarcnt) > 0 AND var_pop(bedroomcnt) > 0 THEN greatest(-1e0, least(1e0, corr(taxvaluedollarcnt, bedroomcnt))) END AS r FROM properties_2017 WHERE taxvaluedollarcnt IS NOT NULL AND bedroomcnt IS NOT NULL
UNION ALL
SELECT 'taxvaluedollarcnt' AS x, 'calculatedfinishedsquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxvaluedollarcnt) > 0 AND var_pop(calculatedfinishedsquarefeet) > 0 THEN greatest(-1e0, least(1e0, corr(taxvaluedollarcnt, calculatedfinishedsquarefeet))) END AS r FROM properties_2017 WHERE taxvaluedollarcnt IS NOT NULL AND calculatedfinishedsquarefeet IS NOT NULL
UNION ALL
SELECT 'taxvaluedollarcnt' AS x, 'lotsizesquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxvaluedollarcnt) > 0 AND var_pop(lotsizesquarefeet) > 0 THEN greatest(-1e0, least(1e0, corr(taxvaluedollarcnt, lotsizesquarefeet))) END AS r FROM properties_2017 WHERE taxvaluedollarcnt IS NOT NULL AND lotsizesquarefeet IS NOT NULL
UNION ALL
SELECT 'taxvaluedollarcnt' AS x, 'yearbuilt' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxvaluedollarcnt) > 0 AND var_pop(yearbuilt) > 0 THEN greatest(-1e0, least(1e0, corr(taxvaluedollarcnt, yearbuilt))) END AS r FROM properties_2017 WHERE taxvaluedollarcnt IS NOT NULL AND yearbuilt IS NOT NULL
UNION ALL
SELECT 'taxvaluedollarcnt' AS x, 'latitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxvaluedollarcnt) > 0 AND var_pop(latitude) > 0 THEN greatest(-1e0, least(1e0, corr(taxvaluedollarcnt, latitude))) END AS r FROM properties_2017 WHERE taxvaluedollarcnt IS NOT NULL AND latitude IS NOT NULL
UNION ALL
SELECT 'taxvaluedollarcnt' AS x, 'longitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxvaluedollarcnt) > 0 AND var_pop(longitude) > 0 THEN greatest(-1e0, least(1e0, corr(taxvaluedollarcnt, longitude))) END AS r FROM properties_2017 WHERE taxvaluedollarcnt IS NOT NULL AND longitude IS NOT NULL
UNION ALL
SELECT 'taxvaluedollarcnt' AS x, 'structuretaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxvaluedollarcnt) > 0 AND var_pop(structuretaxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(taxvaluedollarcnt, structuretaxvaluedollarcnt))) END AS r FROM properties_2017 WHERE taxvaluedollarcnt IS NOT NULL AND structuretaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'taxvaluedollarcnt' AS x, 'landtaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxvaluedollarcnt) > 0 AND var_pop(landtaxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(taxvaluedollarcnt, landtaxvaluedollarcnt))) END AS r FROM properties_2017 WHERE taxvaluedollarcnt IS NOT NULL AND landtaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'taxvaluedollarcnt' AS x, 'taxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxvaluedollarcnt) > 0 AND var_pop(taxvaluedollarcnt) > 0 THEN 1e0 END AS r FROM properties_2017 WHERE taxvaluedollarcnt IS NOT NULL AND taxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'taxvaluedollarcnt' AS x, 'taxamount' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxvaluedollarcnt) > 0 AND var_pop(taxamount) > 0 THEN greatest(-1e0, least(1e0, corr(taxvaluedollarcnt, taxamount))) END AS r FROM properties_2017 WHERE taxvaluedollarcnt IS NOT NULL AND taxamount IS NOT NULL
UNION ALL
SELECT 'taxamount' AS x, 'bathroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxamount) > 0 AND var_pop(bathroomcnt) > 0 THEN greatest(-1e0, least(1e0, corr(taxamount, bathroomcnt))) END AS r FROM properties_2017 WHERE taxamount IS NOT NULL AND bathroomcnt IS NOT NULL
UNION ALL
SELECT 'taxamount' AS x, 'bedroomcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxamount) > 0 AND var_pop(bedroomcnt) > 0 THEN greatest(-1e0, least(1e0, corr(taxamount, bedroomcnt))) END AS r FROM properties_2017 WHERE taxamount IS NOT NULL AND bedroomcnt IS NOT NULL
UNION ALL
SELECT 'taxamount' AS x, 'calculatedfinishedsquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxamount) > 0 AND var_pop(calculatedfinishedsquarefeet) > 0 THEN greatest(-1e0, least(1e0, corr(taxamount, calculatedfinishedsquarefeet))) END AS r FROM properties_2017 WHERE taxamount IS NOT NULL AND calculatedfinishedsquarefeet IS NOT NULL
UNION ALL
SELECT 'taxamount' AS x, 'lotsizesquarefeet' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxamount) > 0 AND var_pop(lotsizesquarefeet) > 0 THEN greatest(-1e0, least(1e0, corr(taxamount, lotsizesquarefeet))) END AS r FROM properties_2017 WHERE taxamount IS NOT NULL AND lotsizesquarefeet IS NOT NULL
UNION ALL
SELECT 'taxamount' AS x, 'yearbuilt' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxamount) > 0 AND var_pop(yearbuilt) > 0 THEN greatest(-1e0, least(1e0, corr(taxamount, yearbuilt))) END AS r FROM properties_2017 WHERE taxamount IS NOT NULL AND yearbuilt IS NOT NULL
UNION ALL
SELECT 'taxamount' AS x, 'latitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxamount) > 0 AND var_pop(latitude) > 0 THEN greatest(-1e0, least(1e0, corr(taxamount, latitude))) END AS r FROM properties_2017 WHERE taxamount IS NOT NULL AND latitude IS NOT NULL
UNION ALL
SELECT 'taxamount' AS x, 'longitude' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxamount) > 0 AND var_pop(longitude) > 0 THEN greatest(-1e0, least(1e0, corr(taxamount, longitude))) END AS r FROM properties_2017 WHERE taxamount IS NOT NULL AND longitude IS NOT NULL
UNION ALL
SELECT 'taxamount' AS x, 'structuretaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxamount) > 0 AND var_pop(structuretaxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(taxamount, structuretaxvaluedollarcnt))) END AS r FROM properties_2017 WHERE taxamount IS NOT NULL AND structuretaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'taxamount' AS x, 'landtaxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxamount) > 0 AND var_pop(landtaxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(taxamount, landtaxvaluedollarcnt))) END AS r FROM properties_2017 WHERE taxamount IS NOT NULL AND landtaxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'taxamount' AS x, 'taxvaluedollarcnt' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxamount) > 0 AND var_pop(taxvaluedollarcnt) > 0 THEN greatest(-1e0, least(1e0, corr(taxamount, taxvaluedollarcnt))) END AS r FROM properties_2017 WHERE taxamount IS NOT NULL AND taxvaluedollarcnt IS NOT NULL
UNION ALL
SELECT 'taxamount' AS x, 'taxamount' AS y, CASE WHEN count(*) >= 2 AND var_pop(taxamount) > 0 AND var_pop(taxamount) > 0 THEN 1e0 END AS r FROM properties_2017 WHERE taxamount IS NOT NULL AND taxamount IS NOT NULL
