-- uses: site_attributes
SELECT * EXCLUDE (latitude, longitude),
       CASE WHEN isfinite(latitude) THEN round_even(latitude, 5) END AS decimalLatitude,
       CASE WHEN isfinite(longitude) THEN round_even(longitude, 5) END AS decimalLongitude
FROM site_attributes
