-- uses: classified_points
SELECT DISTINCT popid, locationid, latitude, longitude, problem
FROM classified_points
WHERE problem IS NULL OR problem NOT IN ('missing', 'out_of_range')
