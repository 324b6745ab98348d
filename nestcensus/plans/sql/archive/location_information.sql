-- uses: location_terms, coordinate_uncertainty
SELECT s.popid, verbatimLocality, country, countryCode, continent, decimalLatitude,
       decimalLongitude, geodeticDatum, coordinateUncertaintyInMeters
FROM location_terms s
LEFT JOIN coordinate_uncertainty u ON s.popid IS NOT DISTINCT FROM u.popid
