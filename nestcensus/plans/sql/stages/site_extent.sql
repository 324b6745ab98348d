-- uses: site_point_bounds
SELECT popid, lat1 AS minlat, lat2 AS maxlat, lng1 AS minlon, lng2 AS maxlon FROM site_point_bounds
