-- uses: valid_points, coordinate_uncertainty, site_centres
SELECT DISTINCT p.*,
       2 * 6378137 * asin(sqrt(least(1, sin(radians(p.latitude - c.latitude) / 2) ^ 2
           + cos(radians(c.latitude)) * cos(radians(p.latitude))
           * sin(radians(p.longitude - c.longitude) / 2) ^ 2))) AS distance_m,
       coordinateUncertaintyInMeters AS radius_m
FROM valid_points p JOIN site_centres c USING (popid) JOIN coordinate_uncertainty USING (popid)
WHERE distance_m > radius_m
