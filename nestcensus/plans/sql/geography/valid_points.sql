-- uses: site_points
SELECT * FROM site_points
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND NOT (latitude = 0 AND longitude = 0)
