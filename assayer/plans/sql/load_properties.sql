-- The parcel records with NaN read as NULL.
SELECT * FROM properties_2017
