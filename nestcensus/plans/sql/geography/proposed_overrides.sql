-- uses: classified_points
SELECT *, popid IN (SELECT popid FROM extent_overrides) AS has_override
FROM (SELECT popid, min(latitude) AS minlat, max(latitude) AS maxlat, min(longitude) AS minlon,
             max(longitude) AS maxlon, count(*) AS good_points
      FROM classified_points WHERE problem IS NULL GROUP BY ALL)
JOIN (SELECT popid, count(*) AS wrong_points
      FROM classified_points WHERE problem <> 'missing' GROUP BY ALL) USING (popid)
