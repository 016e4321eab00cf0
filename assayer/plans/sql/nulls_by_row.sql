-- Records by the number of columns they miss, and that as a share of the 39 columns.
SELECT CAST(m AS INTEGER) AS num_cols_missing, count(*) AS num_rows, m / 39e0 AS pct_cols_missing
FROM (SELECT CAST(id IS NULL AS INTEGER) + CAST(parcelid IS NULL AS INTEGER) + CAST(airconditioningtypeid IS NULL AS INTEGER) + CAST(architecturalstyletypeid IS NULL AS INTEGER) + CAST(bathroomcnt IS NULL AS INTEGER) + CAST(bedroomcnt IS NULL AS INTEGER) + CAST(buildingclasstypeid IS NULL AS INTEGER) + CAST(calculatedbathnbr IS NULL AS INTEGER) + CAST(calculatedfinishedsquarefeet IS NULL AS INTEGER) + CAST(finishedsquarefeet12 IS NULL AS INTEGER) + CAST(fips IS NULL AS INTEGER) + CAST(fireplacecnt IS NULL AS INTEGER) + CAST(fullbathcnt IS NULL AS INTEGER) + CAST(garagecarcnt IS NULL AS INTEGER) + CAST(heatingorsystemtypeid IS NULL AS INTEGER) + CAST(latitude IS NULL AS INTEGER) + CAST(longitude IS NULL AS INTEGER) + CAST(lotsizesquarefeet IS NULL AS INTEGER) + CAST(numberofstories IS NULL AS INTEGER) + CAST(poolcnt IS NULL AS INTEGER) + CAST(propertycountylandusecode IS NULL AS INTEGER) + CAST(propertylandusetypeid IS NULL AS INTEGER) + CAST(propertyzoningdesc IS NULL AS INTEGER) + CAST(rawcensustractandblock IS NULL AS INTEGER) + CAST(regionidcity IS NULL AS INTEGER) + CAST(regionidcounty IS NULL AS INTEGER) + CAST(regionidzip IS NULL AS INTEGER) + CAST(roomcnt IS NULL AS INTEGER) + CAST(storytypeid IS NULL AS INTEGER) + CAST(typeconstructiontypeid IS NULL AS INTEGER) + CAST(unitcnt IS NULL AS INTEGER) + CAST(yearbuilt IS NULL AS INTEGER) + CAST(structuretaxvaluedollarcnt IS NULL AS INTEGER) + CAST(taxvaluedollarcnt IS NULL AS INTEGER) + CAST(assessmentyear IS NULL AS INTEGER) + CAST(landtaxvaluedollarcnt IS NULL AS INTEGER) + CAST(taxamount IS NULL AS INTEGER) + CAST(taxdelinquencyflag IS NULL AS INTEGER) + CAST(censustractandblock IS NULL AS INTEGER) AS m FROM properties_2017)
GROUP BY m
