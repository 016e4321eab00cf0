-- Missing count and fraction of every parcel-table column.
SELECT 'id' AS column_name, count(*) - count(id) AS num_rows_missing, (count(*) - count(id)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'parcelid' AS column_name, count(*) - count(parcelid) AS num_rows_missing, (count(*) - count(parcelid)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'airconditioningtypeid' AS column_name, count(*) - count(airconditioningtypeid) AS num_rows_missing, (count(*) - count(airconditioningtypeid)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'architecturalstyletypeid' AS column_name, count(*) - count(architecturalstyletypeid) AS num_rows_missing, (count(*) - count(architecturalstyletypeid)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'bathroomcnt' AS column_name, count(*) - count(bathroomcnt) AS num_rows_missing, (count(*) - count(bathroomcnt)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'bedroomcnt' AS column_name, count(*) - count(bedroomcnt) AS num_rows_missing, (count(*) - count(bedroomcnt)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'buildingclasstypeid' AS column_name, count(*) - count(buildingclasstypeid) AS num_rows_missing, (count(*) - count(buildingclasstypeid)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'calculatedbathnbr' AS column_name, count(*) - count(calculatedbathnbr) AS num_rows_missing, (count(*) - count(calculatedbathnbr)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, count(*) - count(calculatedfinishedsquarefeet) AS num_rows_missing, (count(*) - count(calculatedfinishedsquarefeet)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'finishedsquarefeet12' AS column_name, count(*) - count(finishedsquarefeet12) AS num_rows_missing, (count(*) - count(finishedsquarefeet12)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'fips' AS column_name, count(*) - count(fips) AS num_rows_missing, (count(*) - count(fips)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'fireplacecnt' AS column_name, count(*) - count(fireplacecnt) AS num_rows_missing, (count(*) - count(fireplacecnt)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'fullbathcnt' AS column_name, count(*) - count(fullbathcnt) AS num_rows_missing, (count(*) - count(fullbathcnt)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'garagecarcnt' AS column_name, count(*) - count(garagecarcnt) AS num_rows_missing, (count(*) - count(garagecarcnt)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'heatingorsystemtypeid' AS column_name, count(*) - count(heatingorsystemtypeid) AS num_rows_missing, (count(*) - count(heatingorsystemtypeid)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'latitude' AS column_name, count(*) - count(latitude) AS num_rows_missing, (count(*) - count(latitude)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'longitude' AS column_name, count(*) - count(longitude) AS num_rows_missing, (count(*) - count(longitude)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'lotsizesquarefeet' AS column_name, count(*) - count(lotsizesquarefeet) AS num_rows_missing, (count(*) - count(lotsizesquarefeet)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'numberofstories' AS column_name, count(*) - count(numberofstories) AS num_rows_missing, (count(*) - count(numberofstories)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'poolcnt' AS column_name, count(*) - count(poolcnt) AS num_rows_missing, (count(*) - count(poolcnt)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'propertycountylandusecode' AS column_name, count(*) - count(propertycountylandusecode) AS num_rows_missing, (count(*) - count(propertycountylandusecode)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'propertylandusetypeid' AS column_name, count(*) - count(propertylandusetypeid) AS num_rows_missing, (count(*) - count(propertylandusetypeid)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'propertyzoningdesc' AS column_name, count(*) - count(propertyzoningdesc) AS num_rows_missing, (count(*) - count(propertyzoningdesc)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'rawcensustractandblock' AS column_name, count(*) - count(rawcensustractandblock) AS num_rows_missing, (count(*) - count(rawcensustractandblock)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'regionidcity' AS column_name, count(*) - count(regionidcity) AS num_rows_missing, (count(*) - count(regionidcity)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'regionidcounty' AS column_name, count(*) - count(regionidcounty) AS num_rows_missing, (count(*) - count(regionidcounty)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'regionidzip' AS column_name, count(*) - count(regionidzip) AS num_rows_missing, (count(*) - count(regionidzip)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'roomcnt' AS column_name, count(*) - count(roomcnt) AS num_rows_missing, (count(*) - count(roomcnt)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'storytypeid' AS column_name, count(*) - count(storytypeid) AS num_rows_missing, (count(*) - count(storytypeid)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'typeconstructiontypeid' AS column_name, count(*) - count(typeconstructiontypeid) AS num_rows_missing, (count(*) - count(typeconstructiontypeid)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'unitcnt' AS column_name, count(*) - count(unitcnt) AS num_rows_missing, (count(*) - count(unitcnt)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'yearbuilt' AS column_name, count(*) - count(yearbuilt) AS num_rows_missing, (count(*) - count(yearbuilt)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS column_name, count(*) - count(structuretaxvaluedollarcnt) AS num_rows_missing, (count(*) - count(structuretaxvaluedollarcnt)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, count(*) - count(taxvaluedollarcnt) AS num_rows_missing, (count(*) - count(taxvaluedollarcnt)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'assessmentyear' AS column_name, count(*) - count(assessmentyear) AS num_rows_missing, (count(*) - count(assessmentyear)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS column_name, count(*) - count(landtaxvaluedollarcnt) AS num_rows_missing, (count(*) - count(landtaxvaluedollarcnt)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'taxamount' AS column_name, count(*) - count(taxamount) AS num_rows_missing, (count(*) - count(taxamount)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'taxdelinquencyflag' AS column_name, count(*) - count(taxdelinquencyflag) AS num_rows_missing, (count(*) - count(taxdelinquencyflag)) / count(*) AS pct_rows_missing FROM properties_2017
UNION ALL
SELECT 'censustractandblock' AS column_name, count(*) - count(censustractandblock) AS num_rows_missing, (count(*) - count(censustractandblock)) / count(*) AS pct_rows_missing FROM properties_2017
