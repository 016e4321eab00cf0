-- One line per parcel-table column: position, type name, rows and present values.
SELECT 'id' AS column_name, CAST(1 AS INTEGER) AS position, 'bigint' AS data_type, count(*) AS rows, count(id) AS non_missing FROM properties_2017
UNION ALL
SELECT 'parcelid' AS column_name, CAST(2 AS INTEGER) AS position, 'bigint' AS data_type, count(*) AS rows, count(parcelid) AS non_missing FROM properties_2017
UNION ALL
SELECT 'airconditioningtypeid' AS column_name, CAST(3 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(airconditioningtypeid) AS non_missing FROM properties_2017
UNION ALL
SELECT 'architecturalstyletypeid' AS column_name, CAST(4 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(architecturalstyletypeid) AS non_missing FROM properties_2017
UNION ALL
SELECT 'bathroomcnt' AS column_name, CAST(5 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(bathroomcnt) AS non_missing FROM properties_2017
UNION ALL
SELECT 'bedroomcnt' AS column_name, CAST(6 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(bedroomcnt) AS non_missing FROM properties_2017
UNION ALL
SELECT 'buildingclasstypeid' AS column_name, CAST(7 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(buildingclasstypeid) AS non_missing FROM properties_2017
UNION ALL
SELECT 'calculatedbathnbr' AS column_name, CAST(8 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(calculatedbathnbr) AS non_missing FROM properties_2017
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, CAST(9 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(calculatedfinishedsquarefeet) AS non_missing FROM properties_2017
UNION ALL
SELECT 'finishedsquarefeet12' AS column_name, CAST(10 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(finishedsquarefeet12) AS non_missing FROM properties_2017
UNION ALL
SELECT 'fips' AS column_name, CAST(11 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(fips) AS non_missing FROM properties_2017
UNION ALL
SELECT 'fireplacecnt' AS column_name, CAST(12 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(fireplacecnt) AS non_missing FROM properties_2017
UNION ALL
SELECT 'fullbathcnt' AS column_name, CAST(13 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(fullbathcnt) AS non_missing FROM properties_2017
UNION ALL
SELECT 'garagecarcnt' AS column_name, CAST(14 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(garagecarcnt) AS non_missing FROM properties_2017
UNION ALL
SELECT 'heatingorsystemtypeid' AS column_name, CAST(15 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(heatingorsystemtypeid) AS non_missing FROM properties_2017
UNION ALL
SELECT 'latitude' AS column_name, CAST(16 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(latitude) AS non_missing FROM properties_2017
UNION ALL
SELECT 'longitude' AS column_name, CAST(17 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(longitude) AS non_missing FROM properties_2017
UNION ALL
SELECT 'lotsizesquarefeet' AS column_name, CAST(18 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(lotsizesquarefeet) AS non_missing FROM properties_2017
UNION ALL
SELECT 'numberofstories' AS column_name, CAST(19 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(numberofstories) AS non_missing FROM properties_2017
UNION ALL
SELECT 'poolcnt' AS column_name, CAST(20 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(poolcnt) AS non_missing FROM properties_2017
UNION ALL
SELECT 'propertycountylandusecode' AS column_name, CAST(21 AS INTEGER) AS position, 'string' AS data_type, count(*) AS rows, count(propertycountylandusecode) AS non_missing FROM properties_2017
UNION ALL
SELECT 'propertylandusetypeid' AS column_name, CAST(22 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(propertylandusetypeid) AS non_missing FROM properties_2017
UNION ALL
SELECT 'propertyzoningdesc' AS column_name, CAST(23 AS INTEGER) AS position, 'string' AS data_type, count(*) AS rows, count(propertyzoningdesc) AS non_missing FROM properties_2017
UNION ALL
SELECT 'rawcensustractandblock' AS column_name, CAST(24 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(rawcensustractandblock) AS non_missing FROM properties_2017
UNION ALL
SELECT 'regionidcity' AS column_name, CAST(25 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(regionidcity) AS non_missing FROM properties_2017
UNION ALL
SELECT 'regionidcounty' AS column_name, CAST(26 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(regionidcounty) AS non_missing FROM properties_2017
UNION ALL
SELECT 'regionidzip' AS column_name, CAST(27 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(regionidzip) AS non_missing FROM properties_2017
UNION ALL
SELECT 'roomcnt' AS column_name, CAST(28 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(roomcnt) AS non_missing FROM properties_2017
UNION ALL
SELECT 'storytypeid' AS column_name, CAST(29 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(storytypeid) AS non_missing FROM properties_2017
UNION ALL
SELECT 'typeconstructiontypeid' AS column_name, CAST(30 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(typeconstructiontypeid) AS non_missing FROM properties_2017
UNION ALL
SELECT 'unitcnt' AS column_name, CAST(31 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(unitcnt) AS non_missing FROM properties_2017
UNION ALL
SELECT 'yearbuilt' AS column_name, CAST(32 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(yearbuilt) AS non_missing FROM properties_2017
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS column_name, CAST(33 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(structuretaxvaluedollarcnt) AS non_missing FROM properties_2017
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, CAST(34 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(taxvaluedollarcnt) AS non_missing FROM properties_2017
UNION ALL
SELECT 'assessmentyear' AS column_name, CAST(35 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(assessmentyear) AS non_missing FROM properties_2017
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS column_name, CAST(36 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(landtaxvaluedollarcnt) AS non_missing FROM properties_2017
UNION ALL
SELECT 'taxamount' AS column_name, CAST(37 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(taxamount) AS non_missing FROM properties_2017
UNION ALL
SELECT 'taxdelinquencyflag' AS column_name, CAST(38 AS INTEGER) AS position, 'string' AS data_type, count(*) AS rows, count(taxdelinquencyflag) AS non_missing FROM properties_2017
UNION ALL
SELECT 'censustractandblock' AS column_name, CAST(39 AS INTEGER) AS position, 'double' AS data_type, count(*) AS rows, count(censustractandblock) AS non_missing FROM properties_2017
