-- uses: valid_locations
WITH RECURSIVE links AS (
    SELECT DISTINCT popid, a.locationid AS here, b.locationid AS there
    FROM valid_locations a JOIN valid_locations b USING (popid)
    WHERE a.locationid IS NOT NULL AND b.locationid IS NOT NULL
      AND 2 * 6378137 * asin(sqrt(least(1, sin(radians(a.latitude - b.latitude) / 2) ^ 2
          + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * sin(radians(a.longitude - b.longitude) / 2) ^ 2))) <= 150
), reached (popid, origin, here) AS (
    SELECT popid, here, here FROM links GROUP BY popid, here HAVING here = min(there)
    UNION
    SELECT popid, origin, there FROM reached JOIN links USING (popid, here)
)
SELECT *, count(*) OVER (PARTITION BY popid, cluster_id) AS cluster_size
FROM (SELECT popid, here AS locationid, min(origin) AS cluster_id FROM reached GROUP BY ALL)
