-- Read back from CSV: every distinct sale of a single-family parcel paired with each of its records.
SELECT s.id AS sale_id, s.parcelid, s.transactiondate, s.logerror, p.id AS property_id,
       p.airconditioningtypeid, p.architecturalstyletypeid, p.bathroomcnt, p.bedroomcnt, p.buildingclasstypeid, p.calculatedbathnbr, p.calculatedfinishedsquarefeet, p.finishedsquarefeet12, p.fips, p.fireplacecnt, p.fullbathcnt, p.garagecarcnt, p.heatingorsystemtypeid, p.latitude, p.longitude, p.lotsizesquarefeet, p.numberofstories, p.poolcnt, p.propertycountylandusecode, p.propertylandusetypeid, p.propertyzoningdesc, p.rawcensustractandblock, p.regionidcity, p.regionidcounty, p.regionidzip, p.roomcnt, p.storytypeid, p.typeconstructiontypeid, p.unitcnt, p.yearbuilt, p.structuretaxvaluedollarcnt, p.taxvaluedollarcnt, p.assessmentyear, p.landtaxvaluedollarcnt, p.taxamount, p.taxdelinquencyflag, p.censustractandblock
FROM (SELECT DISTINCT * FROM predictions_2017) s JOIN properties_2017 p USING (parcelid)
WHERE p.propertylandusetypeid = 261
