-- uses: site_points, valid_points
WITH middles AS (
    SELECT popid AS site, median(latitude) AS lat, median(longitude) AS lon
    FROM valid_points GROUP BY ALL
), measured AS (
    SELECT site_points.*,
           CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180
                     AND NOT (latitude = 0 AND longitude = 0)
                THEN 2 * 6378137 * asin(sqrt(least(1, sin(radians(latitude - lat) / 2) ^ 2
                     + cos(radians(lat)) * cos(radians(latitude))
                     * sin(radians(longitude - lon) / 2) ^ 2))) END AS distance_m,
           CASE WHEN abs(longitude) <= 90
                THEN 2 * 6378137 * asin(sqrt(least(1, sin(radians(longitude - lat) / 2) ^ 2
                     + cos(radians(lat)) * cos(radians(longitude))
                     * sin(radians(latitude - lon) / 2) ^ 2))) END AS swapped_m
    FROM site_points LEFT JOIN middles ON site IS NOT DISTINCT FROM popid
)
SELECT popid, locationid, latitude, longitude,
       CASE WHEN latitude + longitude IS NULL THEN 'missing'
            WHEN latitude = 0 AND longitude = 0 THEN 'zero'
            WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
            WHEN distance_m > limit_m AND swapped_m <= limit_m THEN 'swapped'
            WHEN distance_m > limit_m THEN 'far' END AS problem,
       distance_m
FROM (SELECT *, greatest(2000, 10 * median(distance_m) OVER (PARTITION BY popid)) AS limit_m
      FROM measured)
