-- Imputing recipe over the enriched latest-sale rows of single-family parcels.
WITH j AS (
  SELECT s.id AS sale_id, s.parcelid, s.transactiondate, s.logerror, p.id AS property_id, p.airconditioningtypeid, p.architecturalstyletypeid, p.bathroomcnt, p.bedroomcnt, p.buildingclasstypeid, p.calculatedbathnbr, p.calculatedfinishedsquarefeet, p.finishedsquarefeet12, p.fips, p.fireplacecnt, p.fullbathcnt, p.garagecarcnt, p.heatingorsystemtypeid, p.latitude, p.longitude, p.lotsizesquarefeet, p.numberofstories, p.poolcnt, p.propertycountylandusecode, p.propertylandusetypeid, p.propertyzoningdesc, p.rawcensustractandblock, p.regionidcity, p.regionidcounty, p.regionidzip, p.roomcnt, p.storytypeid, p.typeconstructiontypeid, p.unitcnt, p.yearbuilt, p.structuretaxvaluedollarcnt, p.taxvaluedollarcnt, p.assessmentyear, p.landtaxvaluedollarcnt, p.taxamount, p.taxdelinquencyflag, p.censustractandblock
  FROM (SELECT DISTINCT * FROM predictions_2017) s LEFT JOIN properties_2017 p USING (parcelid)
  WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
), o AS (
  SELECT * FROM j
  QUALIFY row_number() OVER (
    PARTITION BY parcelid
    ORDER BY CASE WHEN regexp_full_match(trim(transactiondate), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_strptime(trim(transactiondate), '%Y-%m-%d')::DATE END DESC NULLS LAST,
             sale_id DESC, property_id DESC) = 1
),
en AS (SELECT o.parcelid, o.transactiondate, o.logerror, o.airconditioningtypeid, o.architecturalstyletypeid, o.bathroomcnt, o.bedroomcnt, o.buildingclasstypeid, o.calculatedbathnbr, o.calculatedfinishedsquarefeet, o.finishedsquarefeet12, o.fips, o.fireplacecnt, o.fullbathcnt, o.garagecarcnt, o.heatingorsystemtypeid, o.latitude, o.longitude, o.lotsizesquarefeet, o.numberofstories, o.poolcnt, o.propertycountylandusecode, o.propertylandusetypeid, o.propertyzoningdesc, o.rawcensustractandblock, o.regionidcity, o.regionidcounty, o.regionidzip, o.roomcnt, o.storytypeid, o.typeconstructiontypeid, o.unitcnt, o.yearbuilt, o.structuretaxvaluedollarcnt, o.taxvaluedollarcnt, o.assessmentyear, o.landtaxvaluedollarcnt, o.taxamount, o.taxdelinquencyflag, o.censustractandblock, l0.airconditioningdesc, l1.architecturalstyledesc, l2.buildingclassdesc, l3.heatingorsystemdesc, l4.propertylandusedesc, l5.storydesc, l6.typeconstructiondesc
FROM o
LEFT JOIN airconditioningtype l0 ON o.airconditioningtypeid = l0.airconditioningtypeid
LEFT JOIN architecturalstyletype l1 ON o.architecturalstyletypeid = l1.architecturalstyletypeid
LEFT JOIN buildingclasstype l2 ON o.buildingclasstypeid = l2.buildingclasstypeid
LEFT JOIN heatingorsystemtype l3 ON o.heatingorsystemtypeid = l3.heatingorsystemtypeid
LEFT JOIN propertylandusetype l4 ON o.propertylandusetypeid = l4.propertylandusetypeid
LEFT JOIN storytype l5 ON o.storytypeid = l5.storytypeid
LEFT JOIN typeconstructiontype l6 ON o.typeconstructiontypeid = l6.typeconstructiontypeid),
r AS (SELECT * FROM en WHERE propertylandusetypeid = 261),
k AS (SELECT count(parcelid) >= round_even(0.7e0 * count(*), 0) AS k_parcelid, count(transactiondate) >= round_even(0.7e0 * count(*), 0) AS k_transactiondate, count(logerror) >= round_even(0.7e0 * count(*), 0) AS k_logerror, count(airconditioningtypeid) >= round_even(0.7e0 * count(*), 0) AS k_airconditioningtypeid, count(architecturalstyletypeid) >= round_even(0.7e0 * count(*), 0) AS k_architecturalstyletypeid, count(bathroomcnt) >= round_even(0.7e0 * count(*), 0) AS k_bathroomcnt, count(bedroomcnt) >= round_even(0.7e0 * count(*), 0) AS k_bedroomcnt, count(buildingclasstypeid) >= round_even(0.7e0 * count(*), 0) AS k_buildingclasstypeid, count(calculatedbathnbr) >= round_even(0.7e0 * count(*), 0) AS k_calculatedbathnbr, count(calculatedfinishedsquarefeet) >= round_even(0.7e0 * count(*), 0) AS k_calculatedfinishedsquarefeet, count(finishedsquarefeet12) >= round_even(0.7e0 * count(*), 0) AS k_finishedsquarefeet12, count(fips) >= round_even(0.7e0 * count(*), 0) AS k_fips, count(fireplacecnt) >= round_even(0.7e0 * count(*), 0) AS k_fireplacecnt, count(fullbathcnt) >= round_even(0.7e0 * count(*), 0) AS k_fullbathcnt, count(garagecarcnt) >= round_even(0.7e0 * count(*), 0) AS k_garagecarcnt, count(heatingorsystemtypeid) >= round_even(0.7e0 * count(*), 0) AS k_heatingorsystemtypeid, count(latitude) >= round_even(0.7e0 * count(*), 0) AS k_latitude, count(longitude) >= round_even(0.7e0 * count(*), 0) AS k_longitude, count(lotsizesquarefeet) >= round_even(0.7e0 * count(*), 0) AS k_lotsizesquarefeet, count(numberofstories) >= round_even(0.7e0 * count(*), 0) AS k_numberofstories, count(poolcnt) >= round_even(0.7e0 * count(*), 0) AS k_poolcnt, count(propertycountylandusecode) >= round_even(0.7e0 * count(*), 0) AS k_propertycountylandusecode, count(propertylandusetypeid) >= round_even(0.7e0 * count(*), 0) AS k_propertylandusetypeid, count(propertyzoningdesc) >= round_even(0.7e0 * count(*), 0) AS k_propertyzoningdesc, count(rawcensustractandblock) >= round_even(0.7e0 * count(*), 0) AS k_rawcensustractandblock, count(regionidcity) >= round_even(0.7e0 * count(*), 0) AS k_regionidcity, count(regionidcounty) >= round_even(0.7e0 * count(*), 0) AS k_regionidcounty, count(regionidzip) >= round_even(0.7e0 * count(*), 0) AS k_regionidzip, count(roomcnt) >= round_even(0.7e0 * count(*), 0) AS k_roomcnt, count(storytypeid) >= round_even(0.7e0 * count(*), 0) AS k_storytypeid, count(typeconstructiontypeid) >= round_even(0.7e0 * count(*), 0) AS k_typeconstructiontypeid, count(unitcnt) >= round_even(0.7e0 * count(*), 0) AS k_unitcnt, count(yearbuilt) >= round_even(0.7e0 * count(*), 0) AS k_yearbuilt, count(structuretaxvaluedollarcnt) >= round_even(0.7e0 * count(*), 0) AS k_structuretaxvaluedollarcnt, count(taxvaluedollarcnt) >= round_even(0.7e0 * count(*), 0) AS k_taxvaluedollarcnt, count(assessmentyear) >= round_even(0.7e0 * count(*), 0) AS k_assessmentyear, count(landtaxvaluedollarcnt) >= round_even(0.7e0 * count(*), 0) AS k_landtaxvaluedollarcnt, count(taxamount) >= round_even(0.7e0 * count(*), 0) AS k_taxamount, count(taxdelinquencyflag) >= round_even(0.7e0 * count(*), 0) AS k_taxdelinquencyflag, count(censustractandblock) >= round_even(0.7e0 * count(*), 0) AS k_censustractandblock, count(airconditioningdesc) >= round_even(0.7e0 * count(*), 0) AS k_airconditioningdesc, count(architecturalstyledesc) >= round_even(0.7e0 * count(*), 0) AS k_architecturalstyledesc, count(buildingclassdesc) >= round_even(0.7e0 * count(*), 0) AS k_buildingclassdesc, count(heatingorsystemdesc) >= round_even(0.7e0 * count(*), 0) AS k_heatingorsystemdesc, count(propertylandusedesc) >= round_even(0.7e0 * count(*), 0) AS k_propertylandusedesc, count(storydesc) >= round_even(0.7e0 * count(*), 0) AS k_storydesc, count(typeconstructiondesc) >= round_even(0.7e0 * count(*), 0) AS k_typeconstructiondesc, CAST(count(parcelid) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(transactiondate) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(logerror) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(airconditioningtypeid) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(architecturalstyletypeid) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(bathroomcnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(bedroomcnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(buildingclasstypeid) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(calculatedbathnbr) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(calculatedfinishedsquarefeet) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(finishedsquarefeet12) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(fips) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(fireplacecnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(fullbathcnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(garagecarcnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(heatingorsystemtypeid) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(latitude) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(longitude) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(lotsizesquarefeet) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(numberofstories) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(poolcnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(propertycountylandusecode) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(propertylandusetypeid) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(propertyzoningdesc) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(rawcensustractandblock) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(regionidcity) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(regionidcounty) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(regionidzip) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(roomcnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(storytypeid) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(typeconstructiontypeid) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(unitcnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(yearbuilt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(structuretaxvaluedollarcnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(taxvaluedollarcnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(assessmentyear) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(landtaxvaluedollarcnt) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(taxamount) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(taxdelinquencyflag) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(censustractandblock) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(airconditioningdesc) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(architecturalstyledesc) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(buildingclassdesc) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(heatingorsystemdesc) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(propertylandusedesc) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(storydesc) >= round_even(0.7e0 * count(*), 0) AS INTEGER) + CAST(count(typeconstructiondesc) >= round_even(0.7e0 * count(*), 0) AS INTEGER) AS nk FROM r),
f AS (SELECT r.* FROM r, k WHERE CASE WHEN k.k_parcelid THEN CAST(r.parcelid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_transactiondate THEN CAST(r.transactiondate IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_logerror THEN CAST(r.logerror IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_airconditioningtypeid THEN CAST(r.airconditioningtypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_architecturalstyletypeid THEN CAST(r.architecturalstyletypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_bathroomcnt THEN CAST(r.bathroomcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_bedroomcnt THEN CAST(r.bedroomcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_buildingclasstypeid THEN CAST(r.buildingclasstypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_calculatedbathnbr THEN CAST(r.calculatedbathnbr IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_calculatedfinishedsquarefeet THEN CAST(r.calculatedfinishedsquarefeet IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_finishedsquarefeet12 THEN CAST(r.finishedsquarefeet12 IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_fips THEN CAST(r.fips IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_fireplacecnt THEN CAST(r.fireplacecnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_fullbathcnt THEN CAST(r.fullbathcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_garagecarcnt THEN CAST(r.garagecarcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_heatingorsystemtypeid THEN CAST(r.heatingorsystemtypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_latitude THEN CAST(r.latitude IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_longitude THEN CAST(r.longitude IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_lotsizesquarefeet THEN CAST(r.lotsizesquarefeet IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_numberofstories THEN CAST(r.numberofstories IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_poolcnt THEN CAST(r.poolcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_propertycountylandusecode THEN CAST(r.propertycountylandusecode IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_propertylandusetypeid THEN CAST(r.propertylandusetypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_propertyzoningdesc THEN CAST(r.propertyzoningdesc IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_rawcensustractandblock THEN CAST(r.rawcensustractandblock IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_regionidcity THEN CAST(r.regionidcity IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_regionidcounty THEN CAST(r.regionidcounty IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_regionidzip THEN CAST(r.regionidzip IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_roomcnt THEN CAST(r.roomcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_storytypeid THEN CAST(r.storytypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_typeconstructiontypeid THEN CAST(r.typeconstructiontypeid IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_unitcnt THEN CAST(r.unitcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_yearbuilt THEN CAST(r.yearbuilt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_structuretaxvaluedollarcnt THEN CAST(r.structuretaxvaluedollarcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_taxvaluedollarcnt THEN CAST(r.taxvaluedollarcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_assessmentyear THEN CAST(r.assessmentyear IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_landtaxvaluedollarcnt THEN CAST(r.landtaxvaluedollarcnt IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_taxamount THEN CAST(r.taxamount IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_taxdelinquencyflag THEN CAST(r.taxdelinquencyflag IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_censustractandblock THEN CAST(r.censustractandblock IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_airconditioningdesc THEN CAST(r.airconditioningdesc IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_architecturalstyledesc THEN CAST(r.architecturalstyledesc IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_buildingclassdesc THEN CAST(r.buildingclassdesc IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_heatingorsystemdesc THEN CAST(r.heatingorsystemdesc IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_propertylandusedesc THEN CAST(r.propertylandusedesc IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_storydesc THEN CAST(r.storydesc IS NOT NULL AS INTEGER) ELSE 0 END + CASE WHEN k.k_typeconstructiondesc THEN CAST(r.typeconstructiondesc IS NOT NULL AS INTEGER) ELSE 0 END >= round_even(0.6e0 * k.nk, 0)),
med AS (SELECT median(calculatedfinishedsquarefeet) AS m_calculatedfinishedsquarefeet, median(lotsizesquarefeet) AS m_lotsizesquarefeet, median(yearbuilt) AS m_yearbuilt, median(structuretaxvaluedollarcnt) AS m_structuretaxvaluedollarcnt FROM f),
mode_regionidcity AS (SELECT regionidcity AS v FROM f WHERE regionidcity IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
mode_regionidzip AS (SELECT regionidzip AS v FROM f WHERE regionidzip IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
g AS (SELECT f.* REPLACE (coalesce(calculatedfinishedsquarefeet, m_calculatedfinishedsquarefeet) AS calculatedfinishedsquarefeet, coalesce(lotsizesquarefeet, m_lotsizesquarefeet) AS lotsizesquarefeet, coalesce(yearbuilt, m_yearbuilt) AS yearbuilt, coalesce(structuretaxvaluedollarcnt, m_structuretaxvaluedollarcnt) AS structuretaxvaluedollarcnt, coalesce(regionidcity, (SELECT v FROM mode_regionidcity)) AS regionidcity, coalesce(regionidzip, (SELECT v FROM mode_regionidzip)) AS regionidzip) FROM f, med)
SELECT g.parcelid, g.logerror, g.bathroomcnt, g.bedroomcnt, g.calculatedfinishedsquarefeet, g.fips, g.latitude, g.longitude, g.lotsizesquarefeet, g.propertycountylandusecode, g.rawcensustractandblock, g.regionidcity, g.regionidzip, g.yearbuilt, g.structuretaxvaluedollarcnt, g.taxvaluedollarcnt, g.landtaxvaluedollarcnt, g.taxamount
FROM g, k
WHERE (NOT k.k_parcelid OR g.parcelid IS NOT NULL) AND (NOT k.k_logerror OR g.logerror IS NOT NULL) AND (NOT k.k_airconditioningtypeid OR g.airconditioningtypeid IS NOT NULL) AND (NOT k.k_architecturalstyletypeid OR g.architecturalstyletypeid IS NOT NULL) AND (NOT k.k_bathroomcnt OR g.bathroomcnt IS NOT NULL) AND (NOT k.k_bedroomcnt OR g.bedroomcnt IS NOT NULL) AND (NOT k.k_buildingclasstypeid OR g.buildingclasstypeid IS NOT NULL) AND (NOT k.k_calculatedfinishedsquarefeet OR g.calculatedfinishedsquarefeet IS NOT NULL) AND (NOT k.k_fips OR g.fips IS NOT NULL) AND (NOT k.k_fireplacecnt OR g.fireplacecnt IS NOT NULL) AND (NOT k.k_garagecarcnt OR g.garagecarcnt IS NOT NULL) AND (NOT k.k_heatingorsystemtypeid OR g.heatingorsystemtypeid IS NOT NULL) AND (NOT k.k_latitude OR g.latitude IS NOT NULL) AND (NOT k.k_longitude OR g.longitude IS NOT NULL) AND (NOT k.k_lotsizesquarefeet OR g.lotsizesquarefeet IS NOT NULL) AND (NOT k.k_numberofstories OR g.numberofstories IS NOT NULL) AND (NOT k.k_poolcnt OR g.poolcnt IS NOT NULL) AND (NOT k.k_propertycountylandusecode OR g.propertycountylandusecode IS NOT NULL) AND (NOT k.k_propertyzoningdesc OR g.propertyzoningdesc IS NOT NULL) AND (NOT k.k_rawcensustractandblock OR g.rawcensustractandblock IS NOT NULL) AND (NOT k.k_regionidcity OR g.regionidcity IS NOT NULL) AND (NOT k.k_regionidzip OR g.regionidzip IS NOT NULL) AND (NOT k.k_storytypeid OR g.storytypeid IS NOT NULL) AND (NOT k.k_typeconstructiontypeid OR g.typeconstructiontypeid IS NOT NULL) AND (NOT k.k_unitcnt OR g.unitcnt IS NOT NULL) AND (NOT k.k_yearbuilt OR g.yearbuilt IS NOT NULL) AND (NOT k.k_structuretaxvaluedollarcnt OR g.structuretaxvaluedollarcnt IS NOT NULL) AND (NOT k.k_taxvaluedollarcnt OR g.taxvaluedollarcnt IS NOT NULL) AND (NOT k.k_landtaxvaluedollarcnt OR g.landtaxvaluedollarcnt IS NOT NULL) AND (NOT k.k_taxamount OR g.taxamount IS NOT NULL) AND (NOT k.k_taxdelinquencyflag OR g.taxdelinquencyflag IS NOT NULL) AND (NOT k.k_airconditioningdesc OR g.airconditioningdesc IS NOT NULL) AND (NOT k.k_architecturalstyledesc OR g.architecturalstyledesc IS NOT NULL) AND (NOT k.k_buildingclassdesc OR g.buildingclassdesc IS NOT NULL) AND (NOT k.k_heatingorsystemdesc OR g.heatingorsystemdesc IS NOT NULL) AND (NOT k.k_storydesc OR g.storydesc IS NOT NULL) AND (NOT k.k_typeconstructiondesc OR g.typeconstructiondesc IS NOT NULL)
