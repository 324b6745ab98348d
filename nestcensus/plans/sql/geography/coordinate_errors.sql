-- uses: classified_points
SELECT * FROM classified_points WHERE problem IS NOT NULL
