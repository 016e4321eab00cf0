-- Single-family records with at least round-half-even(0.6 c) values among the c well-filled columns.
WITH r AS (SELECT * FROM properties_2017 WHERE propertylandusetypeid = 261),
k AS (SELECT count(id) >= round_even(0.7e0 * count(*), 0) AS k_id, count(parcelid) >= round_even(0.7e0 * count(*), 0) AS k_parcelid, count(airconditioningtypeid) >= round_even(0.7e0 * count(*), 0) AS k_airconditioningtypeid, count(architecturalstyletypeid) >= round_even(0.7e0 * count(*), 0) AS k_architecturalstyletypeid, count(bathroomcnt) >= round_even(0.7e0 * count(*), 0) AS k_bathroomcnt, count(bedroomcnt) >= round_even(0.7e0 * count(*), 0) AS k_bedroomcnt, count(buildingclasstypeid) >= round_even(0.7e0 * count(*), 0) AS k_buildingclasstypeid, count(calculatedbathnbr) >= round_even(0.7e0 * count(*), 0) AS k_calculatedbathnbr, count(calculatedfinishedsquarefeet) >= round_even(0.7e0 * count(*), 0) AS k_calculatedfinishedsquarefeet, count(finishedsquarefeet12) >= round_even(0.7e0 * count(*), 0) AS k_finishedsquarefeet12, count(fips) >= round_even(0.7e0 * count(*), 0) AS k_fips, count(fireplacecnt) >= round_even(0.7e0 * count(*), 0) AS k_fireplacecnt, count(fullbathcnt) >= round_even(0.7e0 * count(*), 0) AS k_fullbathcnt, count(garagecarcnt) >= round_even(0.7e0 * count(*), 0) AS k_garagecarcnt, count(heatingorsystemtypeid) >= round_even(0.7e0 * count(*), 0) AS k_heatingorsystemtypeid, count(latitude) >= round_even(0.7e0 * count(*), 0) AS k_latitude, count(longitude) >= round_even(0.7e0 * count(*), 0) AS k_longitude, count(lotsizesquarefeet) >= round_even(0.7e0 * count(*), 0) AS k_lotsizesquarefeet, count(numberofstories) >= round_even(0.7e0 * count(*), 0) AS k_numberofstories, count(poolcnt) >= round_even(0.7e0 * count(*), 0) AS k_poolcnt, count(propertycountylandusecode) >= round_even(0.7e0 * count(*), 0) AS k_propertycountylandusecode, count(propertylandusetypeid) >= round_even(0.7e0 * count(*), 0) AS k_propertylandusetypeid, count(propertyzoningdesc) >= round_even(0.7e0 * count(*), 0) AS k_propertyzoningdesc, count(rawcensustractandblock) >= round_even(0.7e0 * count(*), 0) AS k_rawcensustractandblock, count(regionidcity) >= round_even(0.7e0 * count(*), 0) AS k_regionidcity, count(regionidcounty) >= round_even(0.7e0 * count(*), 0) AS k_regionidcounty, count(regionidzip) >= round_even(0.7e0 * count(*), 0) AS k_regionidzip, count(roomcnt) >= round_even(0.7e0 * count(*), 0) AS k_roomcnt, count(storytypeid) >= round_even(0.7e0 * count(*), 0) AS k_storytypeid, count(typeconstructiontypeid) >= round_even(0.7e0 * count(*), 0) AS k_typeconstructiontypeid, count(unitcnt) >= round_even(0.7e0 * count(*), 0) AS k_unitcnt, count(yearbuilt) >= round_even(0.7e0 * count(*), 0) AS k_yearbuilt, count(structuretaxvaluedollarcnt) >= round_even(0.7e0 * count(*), 0) AS k_structuretaxvaluedollarcnt, count(taxvaluedollarcnt) >= round_even(0.7e0 * count(*), 0) AS k_taxvaluedollarcnt, count(assessmentyear) >= round_even(0.7e0 * count(*), 0) AS k_assessmentyear, count(landtaxvaluedollarcnt) >= round_even(0.7e0 * count(*), 0) AS k_landtaxvaluedollarcnt, count(taxamount) >= round_even(0.7e0 * count(*), 0) AS k_taxamount, count(taxdelinquencyflag) >= round_even(0.7e0 * count(*), 0) AS k_taxdelinquencyflag, count(censustractandblock) >= round_even(0.7e0 * count(*), 0) AS k_censustractandblock, CAST(count(id) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(parcelid) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(airconditioningtypeid) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(architecturalstyletypeid) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(bathroomcnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(bedroomcnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(buildingclasstypeid) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(calculatedbathnbr) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(calculatedfinishedsquarefeet) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(finishedsquarefeet12) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(fips) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(fireplacecnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(fullbathcnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(garagecarcnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(heatingorsystemtypeid) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(latitude) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(longitude) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(lotsizesquarefeet) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(numberofstories) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(poolcnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(propertycountylandusecode) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(propertylandusetypeid) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(propertyzoningdesc) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(rawcensustractandblock) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(regionidcity) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(regionidcounty) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(regionidzip) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(roomcnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(storytypeid) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(typeconstructiontypeid) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(unitcnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(yearbuilt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(structuretaxvaluedollarcnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(taxvaluedollarcnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(assessmentyear) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(landtaxvaluedollarcnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(taxamount) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(taxdelinquencyflag) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(censustractandblock) >= round_even(0.7e0 * count(*), 0) AS INTEGER) AS c FROM r)
SELECT id, CAST(CASE WHEN k.k_id THEN CAST(id IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_parcelid THEN CAST(parcelid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_airconditioningtypeid THEN CAST(airconditioningtypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_architecturalstyletypeid THEN CAST(architecturalstyletypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_bathroomcnt THEN CAST(bathroomcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_bedroomcnt THEN CAST(bedroomcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_buildingclasstypeid THEN CAST(buildingclasstypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_calculatedbathnbr THEN CAST(calculatedbathnbr IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_calculatedfinishedsquarefeet THEN CAST(calculatedfinishedsquarefeet IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_finishedsquarefeet12 THEN CAST(finishedsquarefeet12 IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_fips THEN CAST(fips IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_fireplacecnt THEN CAST(fireplacecnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_fullbathcnt THEN CAST(fullbathcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_garagecarcnt THEN CAST(garagecarcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_heatingorsystemtypeid THEN CAST(heatingorsystemtypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_latitude THEN CAST(latitude IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_longitude THEN CAST(longitude IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_lotsizesquarefeet THEN CAST(lotsizesquarefeet IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_numberofstories THEN CAST(numberofstories IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_poolcnt THEN CAST(poolcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_propertycountylandusecode THEN CAST(propertycountylandusecode IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_propertylandusetypeid THEN CAST(propertylandusetypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_propertyzoningdesc THEN CAST(propertyzoningdesc IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_rawcensustractandblock THEN CAST(rawcensustractandblock IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_regionidcity THEN CAST(regionidcity IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_regionidcounty THEN CAST(regionidcounty IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_regionidzip THEN CAST(regionidzip IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_roomcnt THEN CAST(roomcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_storytypeid THEN CAST(storytypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_typeconstructiontypeid THEN CAST(typeconstructiontypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_unitcnt THEN CAST(unitcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_yearbuilt THEN CAST(yearbuilt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_structuretaxvaluedollarcnt THEN CAST(structuretaxvaluedollarcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_taxvaluedollarcnt THEN CAST(taxvaluedollarcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_assessmentyear THEN CAST(assessmentyear IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_landtaxvaluedollarcnt THEN CAST(landtaxvaluedollarcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_taxamount THEN CAST(taxamount IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_taxdelinquencyflag THEN CAST(taxdelinquencyflag IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_censustractandblock THEN CAST(censustractandblock IS NOT NULL AS INTEGER) ELSE 0 END AS INTEGER) AS values_present
FROM r, k
WHERE CASE WHEN k.k_id THEN CAST(id IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_parcelid THEN CAST(parcelid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_airconditioningtypeid THEN CAST(airconditioningtypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_architecturalstyletypeid THEN CAST(architecturalstyletypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_bathroomcnt THEN CAST(bathroomcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_bedroomcnt THEN CAST(bedroomcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_buildingclasstypeid THEN CAST(buildingclasstypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_calculatedbathnbr THEN CAST(calculatedbathnbr IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_calculatedfinishedsquarefeet THEN CAST(calculatedfinishedsquarefeet IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_finishedsquarefeet12 THEN CAST(finishedsquarefeet12 IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_fips THEN CAST(fips IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_fireplacecnt THEN CAST(fireplacecnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_fullbathcnt THEN CAST(fullbathcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_garagecarcnt THEN CAST(garagecarcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_heatingorsystemtypeid THEN CAST(heatingorsystemtypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_latitude THEN CAST(latitude IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_longitude THEN CAST(longitude IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_lotsizesquarefeet THEN CAST(lotsizesquarefeet IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_numberofstories THEN CAST(numberofstories IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_poolcnt THEN CAST(poolcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_propertycountylandusecode THEN CAST(propertycountylandusecode IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_propertylandusetypeid THEN CAST(propertylandusetypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_propertyzoningdesc THEN CAST(propertyzoningdesc IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_rawcensustractandblock THEN CAST(rawcensustractandblock IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_regionidcity THEN CAST(regionidcity IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_regionidcounty THEN CAST(regionidcounty IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_regionidzip THEN CAST(regionidzip IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_roomcnt THEN CAST(roomcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_storytypeid THEN CAST(storytypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_typeconstructiontypeid THEN CAST(typeconstructiontypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_unitcnt THEN CAST(unitcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_yearbuilt THEN CAST(yearbuilt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_structuretaxvaluedollarcnt THEN CAST(structuretaxvaluedollarcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_taxvaluedollarcnt THEN CAST(taxvaluedollarcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_assessmentyear THEN CAST(assessmentyear IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_landtaxvaluedollarcnt THEN CAST(landtaxvaluedollarcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_taxamount THEN CAST(taxamount IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_taxdelinquencyflag THEN CAST(taxdelinquencyflag IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_censustractandblock THEN CAST(censustractandblock IS NOT NULL AS INTEGER) ELSE 0 END >= round_even(0.6e0 * k.c, 0)
