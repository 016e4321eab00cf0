-- Descriptions of the seven type codes for every record (NULL when missing or unknown).
SELECT p.id, p.parcelid, a.airconditioningdesc, s.architecturalstyledesc, b.buildingclassdesc,
       h.heatingorsystemdesc, l.propertylandusedesc, t.storydesc, c.typeconstructiondesc
FROM properties_2017 p
LEFT JOIN airconditioningtype a ON p.airconditioningtypeid = a.airconditioningtypeid
LEFT JOIN architecturalstyletype s ON p.architecturalstyletypeid = s.architecturalstyletypeid
LEFT JOIN buildingclasstype b ON p.buildingclasstypeid = b.buildingclasstypeid
LEFT JOIN heatingorsystemtype h ON p.heatingorsystemtypeid = h.heatingorsystemtypeid
LEFT JOIN propertylandusetype l ON p.propertylandusetypeid = l.propertylandusetypeid
LEFT JOIN storytype t ON p.storytypeid = t.storytypeid
LEFT JOIN typeconstructiontype c ON p.typeconstructiontypeid = c.typeconstructiontypeid
