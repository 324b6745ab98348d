-- uses: site_point_bounds, coordinate_uncertainty
SELECT b.popid, points, coordinateUncertaintyInMeters
FROM site_point_bounds b JOIN coordinate_uncertainty u ON b.popid IS NOT DISTINCT FROM u.popid
