-- Missing fraction per column on single-family records against the 0.3 limit.
SELECT 'id' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(id)) / count(*) END AS missing_fraction, coalesce((count(*) - count(id)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'parcelid' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(parcelid)) / count(*) END AS missing_fraction, coalesce((count(*) - count(parcelid)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'airconditioningtypeid' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(airconditioningtypeid)) / count(*) END AS missing_fraction, coalesce((count(*) - count(airconditioningtypeid)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'architecturalstyletypeid' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(architecturalstyletypeid)) / count(*) END AS missing_fraction, coalesce((count(*) - count(architecturalstyletypeid)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'bathroomcnt' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(bathroomcnt)) / count(*) END AS missing_fraction, coalesce((count(*) - count(bathroomcnt)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'bedroomcnt' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(bedroomcnt)) / count(*) END AS missing_fraction, coalesce((count(*) - count(bedroomcnt)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'buildingclasstypeid' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(buildingclasstypeid)) / count(*) END AS missing_fraction, coalesce((count(*) - count(buildingclasstypeid)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'calculatedbathnbr' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(calculatedbathnbr)) / count(*) END AS missing_fraction, coalesce((count(*) - count(calculatedbathnbr)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(calculatedfinishedsquarefeet)) / count(*) END AS missing_fraction, coalesce((count(*) - count(calculatedfinishedsquarefeet)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'finishedsquarefeet12' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(finishedsquarefeet12)) / count(*) END AS missing_fraction, coalesce((count(*) - count(finishedsquarefeet12)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'fips' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(fips)) / count(*) END AS missing_fraction, coalesce((count(*) - count(fips)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'fireplacecnt' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(fireplacecnt)) / count(*) END AS missing_fraction, coalesce((count(*) - count(fireplacecnt)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'fullbathcnt' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(fullbathcnt)) / count(*) END AS missing_fraction, coalesce((count(*) - count(fullbathcnt)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'garagecarcnt' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(garagecarcnt)) / count(*) END AS missing_fraction, coalesce((count(*) - count(garagecarcnt)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'heatingorsystemtypeid' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(heatingorsystemtypeid)) / count(*) END AS missing_fraction, coalesce((count(*) - count(heatingorsystemtypeid)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'latitude' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(latitude)) / count(*) END AS missing_fraction, coalesce((count(*) - count(latitude)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'longitude' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(longitude)) / count(*) END AS missing_fraction, coalesce((count(*) - count(longitude)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'lotsizesquarefeet' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(lotsizesquarefeet)) / count(*) END AS missing_fraction, coalesce((count(*) - count(lotsizesquarefeet)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'numberofstories' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(numberofstories)) / count(*) END AS missing_fraction, coalesce((count(*) - count(numberofstories)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'poolcnt' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(poolcnt)) / count(*) END AS missing_fraction, coalesce((count(*) - count(poolcnt)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'propertycountylandusecode' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(propertycountylandusecode)) / count(*) END AS missing_fraction, coalesce((count(*) - count(propertycountylandusecode)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'propertylandusetypeid' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(propertylandusetypeid)) / count(*) END AS missing_fraction, coalesce((count(*) - count(propertylandusetypeid)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'propertyzoningdesc' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(propertyzoningdesc)) / count(*) END AS missing_fraction, coalesce((count(*) - count(propertyzoningdesc)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'rawcensustractandblock' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(rawcensustractandblock)) / count(*) END AS missing_fraction, coalesce((count(*) - count(rawcensustractandblock)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'regionidcity' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(regionidcity)) / count(*) END AS missing_fraction, coalesce((count(*) - count(regionidcity)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'regionidcounty' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(regionidcounty)) / count(*) END AS missing_fraction, coalesce((count(*) - count(regionidcounty)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'regionidzip' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(regionidzip)) / count(*) END AS missing_fraction, coalesce((count(*) - count(regionidzip)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'roomcnt' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(roomcnt)) / count(*) END AS missing_fraction, coalesce((count(*) - count(roomcnt)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'storytypeid' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(storytypeid)) / count(*) END AS missing_fraction, coalesce((count(*) - count(storytypeid)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'typeconstructiontypeid' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(typeconstructiontypeid)) / count(*) END AS missing_fraction, coalesce((count(*) - count(typeconstructiontypeid)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'unitcnt' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(unitcnt)) / count(*) END AS missing_fraction, coalesce((count(*) - count(unitcnt)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'yearbuilt' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(yearbuilt)) / count(*) END AS missing_fraction, coalesce((count(*) - count(yearbuilt)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(structuretaxvaluedollarcnt)) / count(*) END AS missing_fraction, coalesce((count(*) - count(structuretaxvaluedollarcnt)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(taxvaluedollarcnt)) / count(*) END AS missing_fraction, coalesce((count(*) - count(taxvaluedollarcnt)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'assessmentyear' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(assessmentyear)) / count(*) END AS missing_fraction, coalesce((count(*) - count(assessmentyear)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(landtaxvaluedollarcnt)) / count(*) END AS missing_fraction, coalesce((count(*) - count(landtaxvaluedollarcnt)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'taxamount' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(taxamount)) / count(*) END AS missing_fraction, coalesce((count(*) - count(taxamount)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'taxdelinquencyflag' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(taxdelinquencyflag)) / count(*) END AS missing_fraction, coalesce((count(*) - count(taxdelinquencyflag)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'censustractandblock' AS column_name, CASE WHEN count(*) > 0 THEN (count(*) - count(censustractandblock)) / count(*) END AS missing_fraction, coalesce((count(*) - count(censustractandblock)) / count(*) <= 0.3e0, true) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
