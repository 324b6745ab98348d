-- uses: valid_locations, valid_centres
WITH positions AS (
    SELECT DISTINCT latitude, longitude FROM valid_locations
), nearest AS (
    SELECT p.*, c.popid AS nearest_popid,
           2 * 6378137 * asin(sqrt(least(1, sin(radians(p.latitude - c.latitude) / 2) ^ 2
               + cos(radians(c.latitude)) * cos(radians(p.latitude))
               * sin(radians(p.longitude - c.longitude) / 2) ^ 2))) AS distance_m
    FROM positions p JOIN valid_centres c ON c.latitude BETWEEN p.latitude - 0.1 AND p.latitude + 0.1
    WHERE distance_m <= 10000
    QUALIFY row_number() OVER (PARTITION BY p.latitude, p.longitude ORDER BY distance_m, c.popid) = 1
)
SELECT DISTINCT popid, locationid, latitude, longitude, nearest_popid, distance_m,
       coalesce(nearest_popid <> popid, nearest_popid IS NOT NULL) AS other_site
FROM valid_locations LEFT JOIN nearest USING (latitude, longitude)
