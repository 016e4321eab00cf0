-- Records per present land-use code.
SELECT propertylandusetypeid, count(*) AS records
FROM properties_2017
WHERE propertylandusetypeid IS NOT NULL AND NOT isnan(propertylandusetypeid)
GROUP BY propertylandusetypeid
