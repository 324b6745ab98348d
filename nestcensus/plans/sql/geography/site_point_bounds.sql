-- uses: site_points
SELECT popid,
       min(longitude) AS lng1, max(longitude) AS lng2, min(latitude) AS lat1, max(latitude) AS lat2,
       count(*) AS points, count(*) - count(latitude + longitude) AS points_missing
FROM site_points
GROUP BY popid
