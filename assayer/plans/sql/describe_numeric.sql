-- Count, mean, sample deviation, extremes and quartiles of every numeric parcel column.
SELECT 'id' AS column_name, count(id) AS count, avg(id) AS mean, CASE WHEN count(id) >= 2 THEN stddev_samp(id) END AS std, min(id) AS min, quantile_cont(id, 0.25) AS q1, quantile_cont(id, 0.5) AS median, quantile_cont(id, 0.75) AS q3, max(id) AS max FROM properties_2017
UNION ALL
SELECT 'parcelid' AS column_name, count(parcelid) AS count, avg(parcelid) AS mean, CASE WHEN count(parcelid) >= 2 THEN stddev_samp(parcelid) END AS std, min(parcelid) AS min, quantile_cont(parcelid, 0.25) AS q1, quantile_cont(parcelid, 0.5) AS median, quantile_cont(parcelid, 0.75) AS q3, max(parcelid) AS max FROM properties_2017
UNION ALL
SELECT 'airconditioningtypeid' AS column_name, count(airconditioningtypeid) AS count, avg(airconditioningtypeid) AS mean, CASE WHEN count(airconditioningtypeid) >= 2 THEN stddev_samp(airconditioningtypeid) END AS std, min(airconditioningtypeid) AS min, quantile_cont(airconditioningtypeid, 0.25) AS q1, quantile_cont(airconditioningtypeid, 0.5) AS median, quantile_cont(airconditioningtypeid, 0.75) AS q3, max(airconditioningtypeid) AS max FROM properties_2017
UNION ALL
SELECT 'architecturalstyletypeid' AS column_name, count(architecturalstyletypeid) AS count, avg(architecturalstyletypeid) AS mean, CASE WHEN count(architecturalstyletypeid) >= 2 THEN stddev_samp(architecturalstyletypeid) END AS std, min(architecturalstyletypeid) AS min, quantile_cont(architecturalstyletypeid, 0.25) AS q1, quantile_cont(architecturalstyletypeid, 0.5) AS median, quantile_cont(architecturalstyletypeid, 0.75) AS q3, max(architecturalstyletypeid) AS max FROM properties_2017
UNION ALL
SELECT 'bathroomcnt' AS column_name, count(bathroomcnt) AS count, avg(bathroomcnt) AS mean, CASE WHEN count(bathroomcnt) >= 2 THEN stddev_samp(bathroomcnt) END AS std, min(bathroomcnt) AS min, quantile_cont(bathroomcnt, 0.25) AS q1, quantile_cont(bathroomcnt, 0.5) AS median, quantile_cont(bathroomcnt, 0.75) AS q3, max(bathroomcnt) AS max FROM properties_2017
UNION ALL
SELECT 'bedroomcnt' AS column_name, count(bedroomcnt) AS count, avg(bedroomcnt) AS mean, CASE WHEN count(bedroomcnt) >= 2 THEN stddev_samp(bedroomcnt) END AS std, min(bedroomcnt) AS min, quantile_cont(bedroomcnt, 0.25) AS q1, quantile_cont(bedroomcnt, 0.5) AS median, quantile_cont(bedroomcnt, 0.75) AS q3, max(bedroomcnt) AS max FROM properties_2017
UNION ALL
SELECT 'buildingclasstypeid' AS column_name, count(buildingclasstypeid) AS count, avg(buildingclasstypeid) AS mean, CASE WHEN count(buildingclasstypeid) >= 2 THEN stddev_samp(buildingclasstypeid) END AS std, min(buildingclasstypeid) AS min, quantile_cont(buildingclasstypeid, 0.25) AS q1, quantile_cont(buildingclasstypeid, 0.5) AS median, quantile_cont(buildingclasstypeid, 0.75) AS q3, max(buildingclasstypeid) AS max FROM properties_2017
UNION ALL
SELECT 'calculatedbathnbr' AS column_name, count(calculatedbathnbr) AS count, avg(calculatedbathnbr) AS mean, CASE WHEN count(calculatedbathnbr) >= 2 THEN stddev_samp(calculatedbathnbr) END AS std, min(calculatedbathnbr) AS min, quantile_cont(calculatedbathnbr, 0.25) AS q1, quantile_cont(calculatedbathnbr, 0.5) AS median, quantile_cont(calculatedbathnbr, 0.75) AS q3, max(calculatedbathnbr) AS max FROM properties_2017
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, count(calculatedfinishedsquarefeet) AS count, avg(calculatedfinishedsquarefeet) AS mean, CASE WHEN count(calculatedfinishedsquarefeet) >= 2 THEN stddev_samp(calculatedfinishedsquarefeet) END AS std, min(calculatedfinishedsquarefeet) AS min, quantile_cont(calculatedfinishedsquarefeet, 0.25) AS q1, quantile_cont(calculatedfinishedsquarefeet, 0.5) AS median, quantile_cont(calculatedfinishedsquarefeet, 0.75) AS q3, max(calculatedfinishedsquarefeet) AS max FROM properties_2017
UNION ALL
SELECT 'finishedsquarefeet12' AS column_name, count(finishedsquarefeet12) AS count, avg(finishedsquarefeet12) AS mean, CASE WHEN count(finishedsquarefeet12) >= 2 THEN stddev_samp(finishedsquarefeet12) END AS std, min(finishedsquarefeet12) AS min, quantile_cont(finishedsquarefeet12, 0.25) AS q1, quantile_cont(finishedsquarefeet12, 0.5) AS median, quantile_cont(finishedsquarefeet12, 0.75) AS q3, max(finishedsquarefeet12) AS max FROM properties_2017
UNION ALL
SELECT 'fips' AS column_name, count(fips) AS count, avg(fips) AS mean, CASE WHEN count(fips) >= 2 THEN stddev_samp(fips) END AS std, min(fips) AS min, quantile_cont(fips, 0.25) AS q1, quantile_cont(fips, 0.5) AS median, quantile_cont(fips, 0.75) AS q3, max(fips) AS max FROM properties_2017
UNION ALL
SELECT 'fireplacecnt' AS column_name, count(fireplacecnt) AS count, avg(fireplacecnt) AS mean, CASE WHEN count(fireplacecnt) >= 2 THEN stddev_samp(fireplacecnt) END AS std, min(fireplacecnt) AS min, quantile_cont(fireplacecnt, 0.25) AS q1, quantile_cont(fireplacecnt, 0.5) AS median, quantile_cont(fireplacecnt, 0.75) AS q3, max(fireplacecnt) AS max FROM properties_2017
UNION ALL
SELECT 'fullbathcnt' AS column_name, count(fullbathcnt) AS count, avg(fullbathcnt) AS mean, CASE WHEN count(fullbathcnt) >= 2 THEN stddev_samp(fullbathcnt) END AS std, min(fullbathcnt) AS min, quantile_cont(fullbathcnt, 0.25) AS q1, quantile_cont(fullbathcnt, 0.5) AS median, quantile_cont(fullbathcnt, 0.75) AS q3, max(fullbathcnt) AS max FROM properties_2017
UNION ALL
SELECT 'garagecarcnt' AS column_name, count(garagecarcnt) AS count, avg(garagecarcnt) AS mean, CASE WHEN count(garagecarcnt) >= 2 THEN stddev_samp(garagecarcnt) END AS std, min(garagecarcnt) AS min, quantile_cont(garagecarcnt, 0.25) AS q1, quantile_cont(garagecarcnt, 0.5) AS median, quantile_cont(garagecarcnt, 0.75) AS q3, max(garagecarcnt) AS max FROM properties_2017
UNION ALL
SELECT 'heatingorsystemtypeid' AS column_name, count(heatingorsystemtypeid) AS count, avg(heatingorsystemtypeid) AS mean, CASE WHEN count(heatingorsystemtypeid) >= 2 THEN stddev_samp(heatingorsystemtypeid) END AS std, min(heatingorsystemtypeid) AS min, quantile_cont(heatingorsystemtypeid, 0.25) AS q1, quantile_cont(heatingorsystemtypeid, 0.5) AS median, quantile_cont(heatingorsystemtypeid, 0.75) AS q3, max(heatingorsystemtypeid) AS max FROM properties_2017
UNION ALL
SELECT 'latitude' AS column_name, count(latitude) AS count, avg(latitude) AS mean, CASE WHEN count(latitude) >= 2 THEN stddev_samp(latitude) END AS std, min(latitude) AS min, quantile_cont(latitude, 0.25) AS q1, quantile_cont(latitude, 0.5) AS median, quantile_cont(latitude, 0.75) AS q3, max(latitude) AS max FROM properties_2017
UNION ALL
SELECT 'longitude' AS column_name, count(longitude) AS count, avg(longitude) AS mean, CASE WHEN count(longitude) >= 2 THEN stddev_samp(longitude) END AS std, min(longitude) AS min, quantile_cont(longitude, 0.25) AS q1, quantile_cont(longitude, 0.5) AS median, quantile_cont(longitude, 0.75) AS q3, max(longitude) AS max FROM properties_2017
UNION ALL
SELECT 'lotsizesquarefeet' AS column_name, count(lotsizesquarefeet) AS count, avg(lotsizesquarefeet) AS mean, CASE WHEN count(lotsizesquarefeet) >= 2 THEN stddev_samp(lotsizesquarefeet) END AS std, min(lotsizesquarefeet) AS min, quantile_cont(lotsizesquarefeet, 0.25) AS q1, quantile_cont(lotsizesquarefeet, 0.5) AS median, quantile_cont(lotsizesquarefeet, 0.75) AS q3, max(lotsizesquarefeet) AS max FROM properties_2017
UNION ALL
SELECT 'numberofstories' AS column_name, count(numberofstories) AS count, avg(numberofstories) AS mean, CASE WHEN count(numberofstories) >= 2 THEN stddev_samp(numberofstories) END AS std, min(numberofstories) AS min, quantile_cont(numberofstories, 0.25) AS q1, quantile_cont(numberofstories, 0.5) AS median, quantile_cont(numberofstories, 0.75) AS q3, max(numberofstories) AS max FROM properties_2017
UNION ALL
SELECT 'poolcnt' AS column_name, count(poolcnt) AS count, avg(poolcnt) AS mean, CASE WHEN count(poolcnt) >= 2 THEN stddev_samp(poolcnt) END AS std, min(poolcnt) AS min, quantile_cont(poolcnt, 0.25) AS q1, quantile_cont(poolcnt, 0.5) AS median, quantile_cont(poolcnt, 0.75) AS q3, max(poolcnt) AS max FROM properties_2017
UNION ALL
SELECT 'propertylandusetypeid' AS column_name, count(propertylandusetypeid) AS count, avg(propertylandusetypeid) AS mean, CASE WHEN count(propertylandusetypeid) >= 2 THEN stddev_samp(propertylandusetypeid) END AS std, min(propertylandusetypeid) AS min, quantile_cont(propertylandusetypeid, 0.25) AS q1, quantile_cont(propertylandusetypeid, 0.5) AS median, quantile_cont(propertylandusetypeid, 0.75) AS q3, max(propertylandusetypeid) AS max FROM properties_2017
UNION ALL
SELECT 'rawcensustractandblock' AS column_name, count(rawcensustractandblock) AS count, avg(rawcensustractandblock) AS mean, CASE WHEN count(rawcensustractandblock) >= 2 THEN stddev_samp(rawcensustractandblock) END AS std, min(rawcensustractandblock) AS min, quantile_cont(rawcensustractandblock, 0.25) AS q1, quantile_cont(rawcensustractandblock, 0.5) AS median, quantile_cont(rawcensustractandblock, 0.75) AS q3, max(rawcensustractandblock) AS max FROM properties_2017
UNION ALL
SELECT 'regionidcity' AS column_name, count(regionidcity) AS count, avg(regionidcity) AS mean, CASE WHEN count(regionidcity) >= 2 THEN stddev_samp(regionidcity) END AS std, min(regionidcity) AS min, quantile_cont(regionidcity, 0.25) AS q1, quantile_cont(regionidcity, 0.5) AS median, quantile_cont(regionidcity, 0.75) AS q3, max(regionidcity) AS max FROM properties_2017
UNION ALL
SELECT 'regionidcounty' AS column_name, count(regionidcounty) AS count, avg(regionidcounty) AS mean, CASE WHEN count(regionidcounty) >= 2 THEN stddev_samp(regionidcounty) END AS std, min(regionidcounty) AS min, quantile_cont(regionidcounty, 0.25) AS q1, quantile_cont(regionidcounty, 0.5) AS median, quantile_cont(regionidcounty, 0.75) AS q3, max(regionidcounty) AS max FROM properties_2017
UNION ALL
SELECT 'regionidzip' AS column_name, count(regionidzip) AS count, avg(regionidzip) AS mean, CASE WHEN count(regionidzip) >= 2 THEN stddev_samp(regionidzip) END AS std, min(regionidzip) AS min, quantile_cont(regionidzip, 0.25) AS q1, quantile_cont(regionidzip, 0.5) AS median, quantile_cont(regionidzip, 0.75) AS q3, max(regionidzip) AS max FROM properties_2017
UNION ALL
SELECT 'roomcnt' AS column_name, count(roomcnt) AS count, avg(roomcnt) AS mean, CASE WHEN count(roomcnt) >= 2 THEN stddev_samp(roomcnt) END AS std, min(roomcnt) AS min, quantile_cont(roomcnt, 0.25) AS q1, quantile_cont(roomcnt, 0.5) AS median, quantile_cont(roomcnt, 0.75) AS q3, max(roomcnt) AS max FROM properties_2017
UNION ALL
SELECT 'storytypeid' AS column_name, count(storytypeid) AS count, avg(storytypeid) AS mean, CASE WHEN count(storytypeid) >= 2 THEN stddev_samp(storytypeid) END AS std, min(storytypeid) AS min, quantile_cont(storytypeid, 0.25) AS q1, quantile_cont(storytypeid, 0.5) AS median, quantile_cont(storytypeid, 0.75) AS q3, max(storytypeid) AS max FROM properties_2017
UNION ALL
SELECT 'typeconstructiontypeid' AS column_name, count(typeconstructiontypeid) AS count, avg(typeconstructiontypeid) AS mean, CASE WHEN count(typeconstructiontypeid) >= 2 THEN stddev_samp(typeconstructiontypeid) END AS std, min(typeconstructiontypeid) AS min, quantile_cont(typeconstructiontypeid, 0.25) AS q1, quantile_cont(typeconstructiontypeid, 0.5) AS median, quantile_cont(typeconstructiontypeid, 0.75) AS q3, max(typeconstructiontypeid) AS max FROM properties_2017
UNION ALL
SELECT 'unitcnt' AS column_name, count(unitcnt) AS count, avg(unitcnt) AS mean, CASE WHEN count(unitcnt) >= 2 THEN stddev_samp(unitcnt) END AS std, min(unitcnt) AS min, quantile_cont(unitcnt, 0.25) AS q1, quantile_cont(unitcnt, 0.5) AS median, quantile_cont(unitcnt, 0.75) AS q3, max(unitcnt) AS max FROM properties_2017
UNION ALL
SELECT 'yearbuilt' AS column_name, count(yearbuilt) AS count, avg(yearbuilt) AS mean, CASE WHEN count(yearbuilt) >= 2 THEN stddev_samp(yearbuilt) END AS std, min(yearbuilt) AS min, quantile_cont(yearbuilt, 0.25) AS q1, quantile_cont(yearbuilt, 0.5) AS median, quantile_cont(yearbuilt, 0.75) AS q3, max(yearbuilt) AS max FROM properties_2017
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS column_name, count(structuretaxvaluedollarcnt) AS count, avg(structuretaxvaluedollarcnt) AS mean, CASE WHEN count(structuretaxvaluedollarcnt) >= 2 THEN stddev_samp(structuretaxvaluedollarcnt) END AS std, min(structuretaxvaluedollarcnt) AS min, quantile_cont(structuretaxvaluedollarcnt, 0.25) AS q1, quantile_cont(structuretaxvaluedollarcnt, 0.5) AS median, quantile_cont(structuretaxvaluedollarcnt, 0.75) AS q3, max(structuretaxvaluedollarcnt) AS max FROM properties_2017
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, count(taxvaluedollarcnt) AS count, avg(taxvaluedollarcnt) AS mean, CASE WHEN count(taxvaluedollarcnt) >= 2 THEN stddev_samp(taxvaluedollarcnt) END AS std, min(taxvaluedollarcnt) AS min, quantile_cont(taxvaluedollarcnt, 0.25) AS q1, quantile_cont(taxvaluedollarcnt, 0.5) AS median, quantile_cont(taxvaluedollarcnt, 0.75) AS q3, max(taxvaluedollarcnt) AS max FROM properties_2017
UNION ALL
SELECT 'assessmentyear' AS column_name, count(assessmentyear) AS count, avg(assessmentyear) AS mean, CASE WHEN count(assessmentyear) >= 2 THEN stddev_samp(assessmentyear) END AS std, min(assessmentyear) AS min, quantile_cont(assessmentyear, 0.25) AS q1, quantile_cont(assessmentyear, 0.5) AS median, quantile_cont(assessmentyear, 0.75) AS q3, max(assessmentyear) AS max FROM properties_2017
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS column_name, count(landtaxvaluedollarcnt) AS count, avg(landtaxvaluedollarcnt) AS mean, CASE WHEN count(landtaxvaluedollarcnt) >= 2 THEN stddev_samp(landtaxvaluedollarcnt) END AS std, min(landtaxvaluedollarcnt) AS min, quantile_cont(landtaxvaluedollarcnt, 0.25) AS q1, quantile_cont(landtaxvaluedollarcnt, 0.5) AS median, quantile_cont(landtaxvaluedollarcnt, 0.75) AS q3, max(landtaxvaluedollarcnt) AS max FROM properties_2017
UNION ALL
SELECT 'taxamount' AS column_name, count(taxamount) AS count, avg(taxamount) AS mean, CASE WHEN count(taxamount) >= 2 THEN stddev_samp(taxamount) END AS std, min(taxamount) AS min, quantile_cont(taxamount, 0.25) AS q1, quantile_cont(taxamount, 0.5) AS median, quantile_cont(taxamount, 0.75) AS q3, max(taxamount) AS max FROM properties_2017
UNION ALL
SELECT 'censustractandblock' AS column_name, count(censustractandblock) AS count, avg(censustractandblock) AS mean, CASE WHEN count(censustractandblock) >= 2 THEN stddev_samp(censustractandblock) END AS std, min(censustractandblock) AS min, quantile_cont(censustractandblock, 0.25) AS q1, quantile_cont(censustractandblock, 0.5) AS median, quantile_cont(censustractandblock, 0.75) AS q3, max(censustractandblock) AS max FROM properties_2017
