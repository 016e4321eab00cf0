-- Parcels with two or more records: count, sorted ids, sorted distinct present assessment years.
SELECT parcelid, count(*) AS records, list_sort(list(id)) AS ids,
       list_sort(coalesce(list(DISTINCT assessmentyear) FILTER (WHERE assessmentyear IS NOT NULL
                                                               AND NOT isnan(assessmentyear)), [])) AS assessment_years
FROM properties_2017
GROUP BY parcelid
HAVING count(*) >= 2
