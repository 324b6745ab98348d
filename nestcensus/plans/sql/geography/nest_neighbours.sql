-- uses: placed_clutches
WITH nests AS (
    SELECT DISTINCT popid, locationid, breedingseason, latitude, longitude,
           floor(latitude * 1000) AS band
    FROM placed_clutches WHERE origin = 'box'
), distances AS (
    SELECT a.popid, a.locationid, breedingseason,
           a.popid <> b.popid OR a.locationid <> b.locationid AS is_other,
           2 * 6378137 * asin(sqrt(least(1, sin(radians(a.latitude - b.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * sin(radians(a.longitude - b.longitude) / 2) ^ 2))) AS metres
    FROM nests a
    JOIN (SELECT * REPLACE (unnest([band - 1, band, band + 1]) AS band) FROM nests) b
        USING (breedingseason, band)
)
SELECT popid, locationid, breedingseason,
       count(*) FILTER (is_other) AS neighbours, min(metres) FILTER (is_other) AS nearest_m
FROM distances WHERE metres <= 100 GROUP BY ALL
