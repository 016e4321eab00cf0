-- Present values per column on single-family records against round-half-even(0.7 n).
SELECT 'id' AS column_name, count(id) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(id) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'parcelid' AS column_name, count(parcelid) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(parcelid) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'airconditioningtypeid' AS column_name, count(airconditioningtypeid) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(airconditioningtypeid) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'architecturalstyletypeid' AS column_name, count(architecturalstyletypeid) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(architecturalstyletypeid) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'bathroomcnt' AS column_name, count(bathroomcnt) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(bathroomcnt) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'bedroomcnt' AS column_name, count(bedroomcnt) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(bedroomcnt) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'buildingclasstypeid' AS column_name, count(buildingclasstypeid) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(buildingclasstypeid) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'calculatedbathnbr' AS column_name, count(calculatedbathnbr) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(calculatedbathnbr) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, count(calculatedfinishedsquarefeet) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(calculatedfinishedsquarefeet) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'finishedsquarefeet12' AS column_name, count(finishedsquarefeet12) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(finishedsquarefeet12) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'fips' AS column_name, count(fips) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(fips) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'fireplacecnt' AS column_name, count(fireplacecnt) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(fireplacecnt) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'fullbathcnt' AS column_name, count(fullbathcnt) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(fullbathcnt) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'garagecarcnt' AS column_name, count(garagecarcnt) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(garagecarcnt) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'heatingorsystemtypeid' AS column_name, count(heatingorsystemtypeid) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(heatingorsystemtypeid) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'latitude' AS column_name, count(latitude) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(latitude) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'longitude' AS column_name, count(longitude) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(longitude) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'lotsizesquarefeet' AS column_name, count(lotsizesquarefeet) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(lotsizesquarefeet) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'numberofstories' AS column_name, count(numberofstories) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(numberofstories) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'poolcnt' AS column_name, count(poolcnt) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(poolcnt) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'propertycountylandusecode' AS column_name, count(propertycountylandusecode) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(propertycountylandusecode) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'propertylandusetypeid' AS column_name, count(propertylandusetypeid) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(propertylandusetypeid) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'propertyzoningdesc' AS column_name, count(propertyzoningdesc) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(propertyzoningdesc) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'rawcensustractandblock' AS column_name, count(rawcensustractandblock) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(rawcensustractandblock) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'regionidcity' AS column_name, count(regionidcity) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(regionidcity) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'regionidcounty' AS column_name, count(regionidcounty) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(regionidcounty) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'regionidzip' AS column_name, count(regionidzip) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(regionidzip) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'roomcnt' AS column_name, count(roomcnt) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(roomcnt) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'storytypeid' AS column_name, count(storytypeid) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(storytypeid) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'typeconstructiontypeid' AS column_name, count(typeconstructiontypeid) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(typeconstructiontypeid) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'unitcnt' AS column_name, count(unitcnt) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(unitcnt) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'yearbuilt' AS column_name, count(yearbuilt) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(yearbuilt) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS column_name, count(structuretaxvaluedollarcnt) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(structuretaxvaluedollarcnt) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, count(taxvaluedollarcnt) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(taxvaluedollarcnt) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'assessmentyear' AS column_name, count(assessmentyear) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(assessmentyear) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS column_name, count(landtaxvaluedollarcnt) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(landtaxvaluedollarcnt) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'taxamount' AS column_name, count(taxamount) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(taxamount) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'taxdelinquencyflag' AS column_name, count(taxdelinquencyflag) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(taxdelinquencyflag) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
UNION ALL
SELECT 'censustractandblock' AS column_name, count(censustractandblock) AS present, CAST(round_even(0.7e0 * count(*), 0) AS BIGINT) AS threshold, count(censustractandblock) >= round_even(0.7e0 * count(*), 0) AS kept FROM properties_2017 WHERE propertylandusetypeid = 261
