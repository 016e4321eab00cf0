-- Two passes of upper-tail masking at 5 x IQR on single-family records, then complete records.
WITH r0 AS (SELECT id, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, lotsizesquarefeet, taxvaluedollarcnt, taxamount FROM properties_2017 WHERE propertylandusetypeid = 261),
r1q AS (SELECT quantile_cont(bathroomcnt, [0.25, 0.75]) AS q_bathroomcnt, quantile_cont(bedroomcnt, [0.25, 0.75]) AS q_bedroomcnt, quantile_cont(calculatedfinishedsquarefeet, [0.25, 0.75]) AS q_calculatedfinishedsquarefeet, quantile_cont(lotsizesquarefeet, [0.25, 0.75]) AS q_lotsizesquarefeet, quantile_cont(taxvaluedollarcnt, [0.25, 0.75]) AS q_taxvaluedollarcnt, quantile_cont(taxamount, [0.25, 0.75]) AS q_taxamount FROM r0), r1 AS (SELECT id, CASE WHEN bathroomcnt <= q_bathroomcnt[2] + 5 * (q_bathroomcnt[2] - q_bathroomcnt[1]) THEN bathroomcnt END AS bathroomcnt, CASE WHEN bedroomcnt <= q_bedroomcnt[2] + 5 * (q_bedroomcnt[2] - q_bedroomcnt[1]) THEN bedroomcnt END AS bedroomcnt, CASE WHEN calculatedfinishedsquarefeet <= q_calculatedfinishedsquarefeet[2] + 5 * (q_calculatedfinishedsquarefeet[2] - q_calculatedfinishedsquarefeet[1]) THEN calculatedfinishedsquarefeet END AS calculatedfinishedsquarefeet, CASE WHEN lotsizesquarefeet <= q_lotsizesquarefeet[2] + 5 * (q_lotsizesquarefeet[2] - q_lotsizesquarefeet[1]) THEN lotsizesquarefeet END AS lotsizesquarefeet, CASE WHEN taxvaluedollarcnt <= q_taxvaluedollarcnt[2] + 5 * (q_taxvaluedollarcnt[2] - q_taxvaluedollarcnt[1]) THEN taxvaluedollarcnt END AS taxvaluedollarcnt, CASE WHEN taxamount <= q_taxamount[2] + 5 * (q_taxamount[2] - q_taxamount[1]) THEN taxamount END AS taxamount FROM r0, r1q),
r2q AS (SELECT quantile_cont(bathroomcnt, [0.25, 0.75]) AS q_bathroomcnt, quantile_cont(bedroomcnt, [0.25, 0.75]) AS q_bedroomcnt, quantile_cont(calculatedfinishedsquarefeet, [0.25, 0.75]) AS q_calculatedfinishedsquarefeet, quantile_cont(lotsizesquarefeet, [0.25, 0.75]) AS q_lotsizesquarefeet, quantile_cont(taxvaluedollarcnt, [0.25, 0.75]) AS q_taxvaluedollarcnt, quantile_cont(taxamount, [0.25, 0.75]) AS q_taxamount FROM r1), r2 AS (SELECT id, CASE WHEN bathroomcnt <= q_bathroomcnt[2] + 5 * (q_bathroomcnt[2] - q_bathroomcnt[1]) THEN bathroomcnt END AS bathroomcnt, CASE WHEN bedroomcnt <= q_bedroomcnt[2] + 5 * (q_bedroomcnt[2] - q_bedroomcnt[1]) THEN bedroomcnt END AS bedroomcnt, CASE WHEN calculatedfinishedsquarefeet <= q_calculatedfinishedsquarefeet[2] + 5 * (q_calculatedfinishedsquarefeet[2] - q_calculatedfinishedsquarefeet[1]) THEN calculatedfinishedsquarefeet END AS calculatedfinishedsquarefeet, CASE WHEN lotsizesquarefeet <= q_lotsizesquarefeet[2] + 5 * (q_lotsizesquarefeet[2] - q_lotsizesquarefeet[1]) THEN lotsizesquarefeet END AS lotsizesquarefeet, CASE WHEN taxvaluedollarcnt <= q_taxvaluedollarcnt[2] + 5 * (q_taxvaluedollarcnt[2] - q_taxvaluedollarcnt[1]) THEN taxvaluedollarcnt END AS taxvaluedollarcnt, CASE WHEN taxamount <= q_taxamount[2] + 5 * (q_taxamount[2] - q_taxamount[1]) THEN taxamount END AS taxamount FROM r1, r2q)
SELECT * FROM r2 WHERE bathroomcnt IS NOT NULL AND bedroomcnt IS NOT NULL AND calculatedfinishedsquarefeet IS NOT NULL AND lotsizesquarefeet IS NOT NULL AND taxvaluedollarcnt IS NOT NULL AND taxamount IS NOT NULL
