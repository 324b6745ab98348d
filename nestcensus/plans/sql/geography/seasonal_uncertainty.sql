-- uses: valid_locations, valid_centres
WITH extents AS (
    SELECT popid, breedingseason, count(DISTINCT l.locationid) AS boxes,
           min(latitude) AS minlat, max(latitude) AS maxlat,
           min(longitude) AS minlon, max(longitude) AS maxlon
    FROM broods LEFT JOIN valid_locations l USING (popid, locationid)
    WHERE popid IS NOT NULL AND breedingseason IS NOT NULL
    GROUP BY ALL
)
SELECT popid, breedingseason, boxes,
       nullif(100 * CAST(ceil(2 * 6378137 * asin(greatest(
           abs(cos(radians(latitude)) * sin(radians(minlon - longitude) / 2)),
           abs(cos(radians(latitude)) * sin(radians(maxlon - longitude) / 2)),
           abs(sin(radians(minlat - latitude) / 2)),
           abs(sin(radians(maxlat - latitude) / 2)))) / 100) AS BIGINT), 0) AS radius_m
FROM extents LEFT JOIN valid_centres USING (popid)
