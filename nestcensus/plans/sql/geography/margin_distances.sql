-- uses: extent_with_centre
SELECT * EXCLUDE (latitude, longitude),
       2 * 6378137 * asin(abs(cos(radians(latitude)) * sin(radians(minlon - longitude) / 2))) AS west,
       2 * 6378137 * asin(abs(cos(radians(latitude)) * sin(radians(maxlon - longitude) / 2))) AS east,
       CASE WHEN longitude IS NOT NULL
            THEN 2 * 6378137 * asin(abs(sin(radians(maxlat - latitude) / 2))) END AS north,
       CASE WHEN longitude IS NOT NULL
            THEN 2 * 6378137 * asin(abs(sin(radians(minlat - latitude) / 2))) END AS south
FROM extent_with_centre
