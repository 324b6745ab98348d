-- uses: used_locations
SELECT popid, locationid,
       CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
       CASE WHEN isfinite(longitude) THEN longitude END AS longitude
FROM used_locations
