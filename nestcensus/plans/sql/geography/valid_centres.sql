SELECT popid, latitude, longitude FROM pop_codes
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND isfinite(latitude + longitude) AND NOT (latitude = 0 AND longitude = 0)
