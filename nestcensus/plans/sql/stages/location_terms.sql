-- uses: round_coordinates
SELECT popid, popname AS verbatimLocality, country, countrycode AS countryCode,
       decimalLatitude, decimalLongitude, 'Europe' AS continent, 'EPSG:4326' AS geodeticDatum
FROM round_coordinates
