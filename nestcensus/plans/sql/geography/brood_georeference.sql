-- uses: valid_locations, valid_centres
SELECT broodid, b.popid, breedingseason, b.locationid,
       coalesce(l.latitude, c.latitude) AS latitude, coalesce(l.longitude, c.longitude) AS longitude,
       CASE WHEN l.popid IS NOT NULL THEN 'box' WHEN c.popid IS NOT NULL THEN 'site' ELSE 'none' END
           AS origin
FROM broods b
LEFT JOIN valid_locations l ON l.popid = b.popid AND l.locationid = b.locationid
    AND breedingseason BETWEEN coalesce(startseason, -1e10) AND coalesce(endseason, 1e10)
LEFT JOIN valid_centres c ON c.popid = b.popid
QUALIFY row_number() OVER (PARTITION BY broodid, b.popid, breedingseason, b.locationid
                           ORDER BY startseason DESC NULLS LAST, l.latitude, l.longitude) = 1
