-- Per county accuracy over the strict recipe: sparse columns, earliest sale per parcel, complete rows, features, 3 x IQR fences.
WITH e AS (
  SELECT s.id AS sale_id, s.parcelid, s.transactiondate, s.logerror, p.id AS property_id, p.* EXCLUDE (id, parcelid)
  FROM (SELECT DISTINCT * FROM predictions_2017) s JOIN properties_2017 p USING (parcelid)
  WHERE p.propertylandusetypeid = 261
), f AS (
  SELECT count(*) FILTER (WHERE logerror IS NULL) > 0.3e0 * count(*) AS drop_logerror,
         count(*) FILTER (WHERE airconditioningtypeid IS NULL) > 0.3e0 * count(*) AS drop_airconditioningtypeid,
         count(*) FILTER (WHERE architecturalstyletypeid IS NULL) > 0.3e0 * count(*) AS drop_architecturalstyletypeid,
         count(*) FILTER (WHERE bathroomcnt IS NULL) > 0.3e0 * count(*) AS drop_bathroomcnt,
         count(*) FILTER (WHERE bedroomcnt IS NULL) > 0.3e0 * count(*) AS drop_bedroomcnt,
         count(*) FILTER (WHERE buildingclasstypeid IS NULL) > 0.3e0 * count(*) AS drop_buildingclasstypeid,
         count(*) FILTER (WHERE calculatedfinishedsquarefeet IS NULL) > 0.3e0 * count(*) AS drop_calculatedfinishedsquarefeet,
         count(*) FILTER (WHERE fips IS NULL) > 0.3e0 * count(*) AS drop_fips,
         count(*) FILTER (WHERE fireplacecnt IS NULL) > 0.3e0 * count(*) AS drop_fireplacecnt,
         count(*) FILTER (WHERE garagecarcnt IS NULL) > 0.3e0 * count(*) AS drop_garagecarcnt,
         count(*) FILTER (WHERE heatingorsystemtypeid IS NULL) > 0.3e0 * count(*) AS drop_heatingorsystemtypeid,
         count(*) FILTER (WHERE latitude IS NULL) > 0.3e0 * count(*) AS drop_latitude,
         count(*) FILTER (WHERE longitude IS NULL) > 0.3e0 * count(*) AS drop_longitude,
         count(*) FILTER (WHERE lotsizesquarefeet IS NULL) > 0.3e0 * count(*) AS drop_lotsizesquarefeet,
         count(*) FILTER (WHERE numberofstories IS NULL) > 0.3e0 * count(*) AS drop_numberofstories,
         count(*) FILTER (WHERE poolcnt IS NULL) > 0.3e0 * count(*) AS drop_poolcnt,
         count(*) FILTER (WHERE propertyzoningdesc IS NULL) > 0.3e0 * count(*) AS drop_propertyzoningdesc,
         count(*) FILTER (WHERE regionidcity IS NULL) > 0.3e0 * count(*) AS drop_regionidcity,
         count(*) FILTER (WHERE regionidzip IS NULL) > 0.3e0 * count(*) AS drop_regionidzip,
         count(*) FILTER (WHERE storytypeid IS NULL) > 0.3e0 * count(*) AS drop_storytypeid,
         count(*) FILTER (WHERE typeconstructiontypeid IS NULL) > 0.3e0 * count(*) AS drop_typeconstructiontypeid,
         count(*) FILTER (WHERE unitcnt IS NULL) > 0.3e0 * count(*) AS drop_unitcnt,
         count(*) FILTER (WHERE yearbuilt IS NULL) > 0.3e0 * count(*) AS drop_yearbuilt,
         count(*) FILTER (WHERE structuretaxvaluedollarcnt IS NULL) > 0.3e0 * count(*) AS drop_structuretaxvaluedollarcnt,
         count(*) FILTER (WHERE taxvaluedollarcnt IS NULL) > 0.3e0 * count(*) AS drop_taxvaluedollarcnt,
         count(*) FILTER (WHERE landtaxvaluedollarcnt IS NULL) > 0.3e0 * count(*) AS drop_landtaxvaluedollarcnt,
         count(*) FILTER (WHERE taxamount IS NULL) > 0.3e0 * count(*) AS drop_taxamount,
         count(*) FILTER (WHERE taxdelinquencyflag IS NULL) > 0.3e0 * count(*) AS drop_taxdelinquencyflag
  FROM e
), o AS (
  SELECT * FROM e
  QUALIFY row_number() OVER (
    PARTITION BY parcelid
    ORDER BY CASE WHEN regexp_full_match(trim(transactiondate), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_strptime(trim(transactiondate), '%Y-%m-%d')::DATE END ASC NULLS FIRST,
             sale_id, property_id) = 1
), c AS (
  SELECT o.* FROM o, f
  WHERE (f.drop_logerror OR o.logerror IS NOT NULL)
    AND (f.drop_airconditioningtypeid OR o.airconditioningtypeid IS NOT NULL)
    AND (f.drop_architecturalstyletypeid OR o.architecturalstyletypeid IS NOT NULL)
    AND (f.drop_bathroomcnt OR o.bathroomcnt IS NOT NULL)
    AND (f.drop_bedroomcnt OR o.bedroomcnt IS NOT NULL)
    AND (f.drop_buildingclasstypeid OR o.buildingclasstypeid IS NOT NULL)
    AND (f.drop_calculatedfinishedsquarefeet OR o.calculatedfinishedsquarefeet IS NOT NULL)
    AND (f.drop_fips OR o.fips IS NOT NULL)
    AND (f.drop_fireplacecnt OR o.fireplacecnt IS NOT NULL)
    AND (f.drop_garagecarcnt OR o.garagecarcnt IS NOT NULL)
    AND (f.drop_heatingorsystemtypeid OR o.heatingorsystemtypeid IS NOT NULL)
    AND (f.drop_latitude OR o.latitude IS NOT NULL)
    AND (f.drop_longitude OR o.longitude IS NOT NULL)
    AND (f.drop_lotsizesquarefeet OR o.lotsizesquarefeet IS NOT NULL)
    AND (f.drop_numberofstories OR o.numberofstories IS NOT NULL)
    AND (f.drop_poolcnt OR o.poolcnt IS NOT NULL)
    AND (f.drop_propertyzoningdesc OR o.propertyzoningdesc IS NOT NULL)
    AND (f.drop_regionidcity OR o.regionidcity IS NOT NULL)
    AND (f.drop_regionidzip OR o.regionidzip IS NOT NULL)
    AND (f.drop_storytypeid OR o.storytypeid IS NOT NULL)
    AND (f.drop_typeconstructiontypeid OR o.typeconstructiontypeid IS NOT NULL)
    AND (f.drop_unitcnt OR o.unitcnt IS NOT NULL)
    AND (f.drop_yearbuilt OR o.yearbuilt IS NOT NULL)
    AND (f.drop_structuretaxvaluedollarcnt OR o.structuretaxvaluedollarcnt IS NOT NULL)
    AND (f.drop_taxvaluedollarcnt OR o.taxvaluedollarcnt IS NOT NULL)
    AND (f.drop_landtaxvaluedollarcnt OR o.landtaxvaluedollarcnt IS NOT NULL)
    AND (f.drop_taxamount OR o.taxamount IS NOT NULL)
    AND (f.drop_taxdelinquencyflag OR o.taxdelinquencyflag IS NOT NULL)
), d AS (
  SELECT parcelid, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet AS house_size, latitude, longitude,
         lotsizesquarefeet AS lotsize, taxvaluedollarcnt AS actual_value, logerror, 2017 - yearbuilt AS age,
         taxamount / taxvaluedollarcnt * 100 AS tax_rate, taxvaluedollarcnt * pow(10e0, logerror) AS estimated,
         CAST(CAST(regionidcity AS BIGINT) AS VARCHAR) AS regionidcity,
         CAST(CAST(regionidzip AS BIGINT) AS VARCHAR) AS regionidzip,
         CAST(coalesce(fips = 6037, false) AS INTEGER) AS "LA",
         CAST(coalesce(fips = 6059, false) AS INTEGER) AS "Orange",
         CAST(coalesce(fips = 6111, false) AS INTEGER) AS "Ventura"
  FROM c WHERE taxvaluedollarcnt <> 0
), q AS (
  SELECT quantile_cont(bathroomcnt, [0.25, 0.75]) AS q_bathroomcnt, quantile_cont(bedroomcnt, [0.25, 0.75]) AS q_bedroomcnt, quantile_cont(house_size, [0.25, 0.75]) AS q_house_size, quantile_cont(lotsize, [0.25, 0.75]) AS q_lotsize, quantile_cont(actual_value, [0.25, 0.75]) AS q_actual_value, quantile_cont(logerror, [0.25, 0.75]) AS q_logerror, quantile_cont(age, [0.25, 0.75]) AS q_age, quantile_cont(tax_rate, [0.25, 0.75]) AS q_tax_rate, quantile_cont(estimated, [0.25, 0.75]) AS q_estimated
  FROM d
), strict AS (
  SELECT d.* FROM d, q
  WHERE (q_bathroomcnt[2] = q_bathroomcnt[1] OR (bathroomcnt > q_bathroomcnt[1] - 3 * (q_bathroomcnt[2] - q_bathroomcnt[1]) AND bathroomcnt < q_bathroomcnt[2] + 3 * (q_bathroomcnt[2] - q_bathroomcnt[1])))
    AND (q_bedroomcnt[2] = q_bedroomcnt[1] OR (bedroomcnt > q_bedroomcnt[1] - 3 * (q_bedroomcnt[2] - q_bedroomcnt[1]) AND bedroomcnt < q_bedroomcnt[2] + 3 * (q_bedroomcnt[2] - q_bedroomcnt[1])))
    AND (q_house_size[2] = q_house_size[1] OR (house_size > q_house_size[1] - 3 * (q_house_size[2] - q_house_size[1]) AND house_size < q_house_size[2] + 3 * (q_house_size[2] - q_house_size[1])))
    AND (q_lotsize[2] = q_lotsize[1] OR (lotsize > q_lotsize[1] - 3 * (q_lotsize[2] - q_lotsize[1]) AND lotsize < q_lotsize[2] + 3 * (q_lotsize[2] - q_lotsize[1])))
    AND (q_actual_value[2] = q_actual_value[1] OR (actual_value > q_actual_value[1] - 3 * (q_actual_value[2] - q_actual_value[1]) AND actual_value < q_actual_value[2] + 3 * (q_actual_value[2] - q_actual_value[1])))
    AND (q_logerror[2] = q_logerror[1] OR (logerror > q_logerror[1] - 3 * (q_logerror[2] - q_logerror[1]) AND logerror < q_logerror[2] + 3 * (q_logerror[2] - q_logerror[1])))
    AND (q_age[2] = q_age[1] OR (age > q_age[1] - 3 * (q_age[2] - q_age[1]) AND age < q_age[2] + 3 * (q_age[2] - q_age[1])))
    AND (q_tax_rate[2] = q_tax_rate[1] OR (tax_rate > q_tax_rate[1] - 3 * (q_tax_rate[2] - q_tax_rate[1]) AND tax_rate < q_tax_rate[2] + 3 * (q_tax_rate[2] - q_tax_rate[1])))
    AND (q_estimated[2] = q_estimated[1] OR (estimated > q_estimated[1] - 3 * (q_estimated[2] - q_estimated[1]) AND estimated < q_estimated[2] + 3 * (q_estimated[2] - q_estimated[1])))
)
SELECT CAST(CASE WHEN "LA" = 1 THEN 6037 WHEN "Orange" = 1 THEN 6059 WHEN "Ventura" = 1 THEN 6111 END AS BIGINT) AS fips,
       count(*) AS sales, avg(logerror) AS mean_logerror,
       sqrt(avg(pow(estimated - actual_value, 2))) AS estimate_rmse, stddev_pop(actual_value) AS county_mean_rmse
FROM strict GROUP BY 1
