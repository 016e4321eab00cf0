-- Size and value columns of single-family records scaled with train-split ranges.
WITH r AS (
  SELECT id, parcelid, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, lotsizesquarefeet, taxvaluedollarcnt,
         CASE WHEN u < 0.64e0 THEN 'train' WHEN u < 0.8e0 THEN 'validate' ELSE 'test' END AS split
  FROM (SELECT *, CAST(('0x' || substr(md5('123:' || CAST(parcelid AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296e0 AS u
        FROM properties_2017 WHERE propertylandusetypeid = 261)
), m AS (
  SELECT min(bathroomcnt) a0, max(bathroomcnt) a1, min(bedroomcnt) b0, max(bedroomcnt) b1,
         min(calculatedfinishedsquarefeet) c0, max(calculatedfinishedsquarefeet) c1,
         min(lotsizesquarefeet) d0, max(lotsizesquarefeet) d1, min(taxvaluedollarcnt) e0, max(taxvaluedollarcnt) e1
  FROM r WHERE split = 'train'
)
SELECT id, parcelid, split,
       (bathroomcnt - a0) / CASE WHEN a1 = a0 THEN 1 ELSE a1 - a0 END AS bathroomcnt,
       (bedroomcnt - b0) / CASE WHEN b1 = b0 THEN 1 ELSE b1 - b0 END AS bedroomcnt,
       (calculatedfinishedsquarefeet - c0) / CASE WHEN c1 = c0 THEN 1 ELSE c1 - c0 END AS calculatedfinishedsquarefeet,
       (lotsizesquarefeet - d0) / CASE WHEN d1 = d0 THEN 1 ELSE d1 - d0 END AS lotsizesquarefeet,
       (taxvaluedollarcnt - e0) / CASE WHEN e1 = e0 THEN 1 ELSE e1 - e0 END AS taxvaluedollarcnt
FROM r, m
