-- uses: site_points, site_extent, site_centres, coordinate_uncertainty
WITH uncorrected AS (
    SELECT popid, nullif(100 * CAST(ceil(2 * 6378137 * asin(greatest(
               abs(cos(radians(latitude)) * sin(radians(minlon - longitude) / 2)),
               abs(cos(radians(latitude)) * sin(radians(maxlon - longitude) / 2)),
               abs(sin(radians(minlat - latitude) / 2)),
               abs(sin(radians(maxlat - latitude) / 2)))) / 100) AS BIGINT), 0) AS radius_without
    FROM site_extent JOIN site_centres USING (popid)
    WHERE latitude + longitude + minlat + minlon IS NOT NULL
), tallied AS (
    SELECT popid, count(latitude + longitude) AS points,
           count(latitude + longitude) FILTER (latitude < minlat OR latitude > maxlat
               OR longitude < minlon OR longitude > maxlon) AS points_outside
    FROM extent_overrides LEFT JOIN site_points USING (popid) GROUP BY ALL
)
SELECT tallied.*, coordinateUncertaintyInMeters AS radius_with, radius_without,
       CASE WHEN u.popid IS NULL THEN 'unused'
            WHEN radius_with IS NOT DISTINCT FROM radius_without THEN 'redundant'
            ELSE 'needed' END AS verdict
FROM tallied LEFT JOIN coordinate_uncertainty u USING (popid) LEFT JOIN uncorrected USING (popid)
